"""Daily demand forecasts per item over a one-week horizon."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_diff,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.aggregates import sum_counts, only_if
from tillhouse.functions.dates import as_date
from tillhouse.functions.orders import is_shipped
from tillhouse.scratch import materialize

DAYS_PER_WEEK = 7
SHOP_HALF_LIFE_WEEKS = 1
ITEM_HALF_LIFE_WEEKS = 4


def forecast_demand(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted and actual units of each previously sold item for the seven days starting at the cutoff.

    The forecast is top-down because most items' sales are too sparse to model as separate time series. The shop's
    total for each weekday is exponentially smoothed with a short half-life to track seasonality, then allocated by
    each item's share of sales, which is smoothed with a longer half-life.
    """
    sales = materialize(
        orders.filter(is_shipped() & (col("quantity") > 0) & isnotnull("item_id"))
        .groupBy("item_id", date_diff(as_date(), lit(cutoff)).alias("offset"))
        .agg(F.sum("quantity").alias("units"))
        .filter(col("offset") < DAYS_PER_WEEK)
    )
    is_past = col("offset") < 0
    item_weight = F.sum(when(is_past, _decayed_units(ITEM_HALF_LIFE_WEEKS)))
    forecasts = [
        struct(
            lit(cutoff + timedelta(offset)).alias("forecast_date"),
            sum_counts(only_if(col("offset") == offset, "units")).alias("actual_units"),
            (item_weight * factor).alias("predicted_units"),
        )
        for offset, factor in enumerate(_compute_weekday_factors(sales.filter(is_past)))
    ]
    items = sales.groupBy("item_id").agg(
        array(*forecasts).alias("days"), bool_or(is_past).alias("sold_before")
    )
    return items.filter("sold_before").select("item_id", inline("days"))


def _compute_weekday_factors(past_sales: DataFrame) -> list[float]:
    """Return the shop's smoothed units for each forecast weekday, divided by the total weight of all items."""
    # Normalize by the weights of all weeks since the first sale so that weeks without sales count as 0 units.
    weekly_decay = 0.5 ** (1 / SHOP_HALF_LIFE_WEEKS)
    normalizer = (1 - F.min(_decay_weight(SHOP_HALF_LIFE_WEEKS)) * weekly_decay) / (
        1 - weekly_decay
    )
    weekday = pmod("offset", lit(DAYS_PER_WEEK))
    shop_units = [
        F.sum(when(weekday == day, _decayed_units(SHOP_HALF_LIFE_WEEKS))) / normalizer
        for day in range(DAYS_PER_WEEK)
    ]
    item_weight_sum = F.sum(_decayed_units(ITEM_HALF_LIFE_WEEKS))
    return list(
        past_sales.agg(
            *(zeroifnull(try_divide(units, item_weight_sum)) for units in shop_units)
        ).first()
    )


def _decayed_units(half_life_weeks: float) -> Column:
    return col("units") * _decay_weight(half_life_weeks)


def _decay_weight(half_life_weeks: float) -> Column:
    """Return a past day's weight: 1 in the week before the cutoff, decaying exponentially for each earlier week."""
    age_weeks = floor((-col("offset") - 1) / DAYS_PER_WEEK)
    return F.pow(lit(0.5), age_weeks / half_life_weeks)
