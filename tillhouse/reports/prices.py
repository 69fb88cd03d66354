"""Reports that compare orders with the list price in effect at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    log,
    regr_intercept,
    regr_slope,
    when,
    zeroifnull,
)

from tillhouse.functions.aggregates import to_money
from tillhouse.functions.orders import is_shipped
from tillhouse.operators.skew import latest, with_running_aggregates
from tillhouse.operators.temporal import asof_lookup

MIN_LINES_FOR_ELASTICITY = 30


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Drop incomplete records and keep the lowest price per item and timestamp as ``list_price``."""
    valid_prices = prices.dropna(subset=["item_id", "price", "date_time"])
    return valid_prices.groupBy("item_id", "date_time").agg(
        F.min("price").alias("list_price")
    )


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Build the validity periods during which an item's price was unchanged. The latest has a null ``valid_to``."""
    price_history = deduplicate_prices(prices).toDF("item_id", "valid_from", "price")
    with_previous = with_running_aggregates(
        price_history, ["item_id"], ["valid_from"], before=latest(col("price"))
    )
    changes = with_previous.filter(~col("price").eqNullSafe(col("before")))
    periods = with_running_aggregates(
        changes, ["item_id"], [desc("valid_from")], valid_to=latest(col("valid_from"))
    )
    return periods.select("item_id", "valid_from", "valid_to", "price")


def with_list_price(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ``list_price`` as of each order's timestamp, or null if there was none."""
    return asof_lookup(orders, deduplicate_prices(prices), ["item_id"], "date_time")


def audit_payments(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Return shipped orders whose payment differs from quantity times list price, or that have no list price."""
    required_cols = ["item_id", "date_time", "quantity", "payment_amount"]
    priced_orders = with_list_price(
        orders.filter(is_shipped())
        .dropna(subset=required_cols)
        .select("uniq_id", *required_cols),
        prices,
    )
    difference = (col("payment_amount") - col("quantity") * col("list_price")).cast(
        "decimal(38,2)"
    )
    finding = (
        when(isnull("list_price"), "no_price")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return priced_orders.filter(~difference.eqNullSafe(0)).select(
        "uniq_id",
        "item_id",
        "date_time",
        "list_price",
        difference.alias("difference"),
        finding.alias("finding"),
    )


def aggregate_sales_by_price_period(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate shipped lines, units and revenue per price period, including periods with no sales."""
    periods = build_price_periods(prices)
    shipped_orders = orders.filter(is_shipped()).select(
        "item_id", "date_time", "quantity", "payment_amount"
    )
    period_starts = periods.select(
        "item_id", col("valid_from").alias("date_time"), "valid_from"
    )
    period_sales = (
        asof_lookup(shipped_orders, period_starts, ["item_id"], "date_time")
        .groupBy("item_id", "valid_from")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("payment_amount").alias("paid"),
        )
    )
    return periods.join(period_sales, ["item_id", "valid_from"], "left").select(
        *periods.columns,
        zeroifnull("lines").alias("line_count"),
        zeroifnull("units").alias("units"),
        to_money("paid").alias("revenue"),
    )


def price_elasticity(
    orders: DataFrame, prices: DataFrame, min_lines: int = MIN_LINES_FOR_ELASTICITY
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log list price for each item.

    Only items with at least ``min_lines`` order lines and variation in both price and quantity are returned.
    """
    shipped_orders = orders.filter(is_shipped() & (col("quantity") > 0)).select(
        "item_id", "date_time", "quantity"
    )
    priced_orders = with_list_price(
        shipped_orders, prices.filter(col("price") > 0)
    ).filter(isnotnull("list_price"))
    log_quantity = log("quantity")
    log_price = log("list_price")
    has_variation = (F.min("list_price") < F.max("list_price")) & (
        F.min("quantity") < F.max("quantity")
    )
    return (
        priced_orders.groupBy("item_id")
        .agg(
            count("*").alias("line_count"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            has_variation.alias("varies"),
        )
        .filter(col("varies") & (col("line_count") >= min_lines))
        .drop("varies")
    )
