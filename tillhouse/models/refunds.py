"""Refund risk model: the probability that a purchase is followed by a refund for the same customer and item."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    exists,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.functions.dates import MINUTES_PER_DAY, as_date, in_range, time_bucket
from tillhouse.functions.orders import is_refund, is_shipped
from tillhouse.models.fitting import fit_logistic_regression
from tillhouse.operators.skew import salted_join, with_group_aggregates
from tillhouse.operators.temporal import get_slot_endpoints
from tillhouse.scratch import materialize

REFUND_WINDOW = timedelta(days=14)
SCORING_PERIOD = timedelta(days=14)
# Pseudo-count of order lines used to smooth item and customer refund rates toward the overall rate.
PRIOR_LINES = 20

CUSTOMER_ITEM_KEYS = ["customer_id", "item_id"]


def score_refund_risk(
    orders: DataFrame,
    cutoff: date,
    training_periods: int = 2,
    half_life_days: float = 56.0,
) -> DataFrame:
    """Return the refund probability and actual label of each purchase in the period starting at the cutoff.

    The model is trained on the latest ``training_periods`` periods whose refund windows all closed before the
    cutoff. Each period's features are computed from all earlier orders, weighted by exponential decay with a
    half-life of ``half_life_days``.
    """
    lines = orders.dropna(subset=[*CUSTOMER_ITEM_KEYS, "date_time"]).filter(
        is_shipped() | is_refund()
    )
    lines = materialize(
        lines.select("uniq_id", *CUSTOMER_ITEM_KEYS, "date_time", "status")
    )

    start_dates = [
        cutoff,
        *(
            cutoff - REFUND_WINDOW - SCORING_PERIOD * (i + 1)
            for i in range(training_periods)
        ),
    ]
    as_of = coalesce(
        *(
            when(in_range(start, start + SCORING_PERIOD - timedelta(1)), start)
            for start in start_dates
        )
    )
    purchases = (
        lines.filter(is_shipped()).withColumn("as_of", as_of).filter(isnotnull("as_of"))
    )
    labeled = materialize(_with_refund_label(purchases, lines.filter(is_refund())))
    examples = materialize(
        salted_join(
            labeled,
            _aggregate_refund_history(lines, start_dates, half_life_days),
            ["as_of", *CUSTOMER_ITEM_KEYS],
        )
    )

    history = lines.filter(as_date() < cutoff)
    base_rate = history.agg((count_if(is_refund()) + 1) / (count("*") + 2)).first()[0]

    def log_refund_rate(level: str) -> Column:
        return log(
            (col(f"{level}_refunds") + PRIOR_LINES * base_rate)
            / (col(f"{level}_lines") + PRIOR_LINES)
        )

    features = {
        "item_share": log_refund_rate("item"),
        "customer_share": log_refund_rate("customer"),
        "pair_refunds": log1p("pair_refunds"),
        "expected_pair_refunds": log1p(col("pair_lines") * base_rate),
    }
    probability = fit_logistic_regression(
        examples.filter(col("as_of") < cutoff), features, col("refunded")
    )
    return examples.filter(col("as_of") == cutoff).select(
        "uniq_id",
        *CUSTOMER_ITEM_KEYS,
        "refunded",
        probability.alias("refund_probability"),
    )


def _with_refund_label(purchases: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add a ``refunded`` label indicating whether a refund followed the purchase within the refund window."""
    slot_minutes = REFUND_WINDOW.days * MINUTES_PER_DAY
    endpoints = get_slot_endpoints(
        refunds, CUSTOMER_ITEM_KEYS, "date_time", slot_minutes
    )
    slot = time_bucket("date_time", slot_minutes)
    # A refund window spans the purchase's slot and the next, so only their endpoints (at most four refunds) matter.
    candidates = endpoints.withColumn("slot", explode(array(slot, slot - 1))).groupBy(
        *CUSTOMER_ITEM_KEYS, "slot"
    )
    candidates = candidates.agg(collect_list("date_time").alias("refunds"))
    purchase_ts = col("date_time")
    refunded = exists(
        "refunds", lambda ts: (ts > purchase_ts) & (ts <= purchase_ts + REFUND_WINDOW)
    )
    joined = salted_join(
        purchases.withColumn("slot", slot),
        candidates,
        [*CUSTOMER_ITEM_KEYS, "slot"],
        "left",
    )
    return joined.select(
        *purchases.columns, refunded.eqNullSafe(True).alias("refunded")
    )


def _aggregate_refund_history(
    lines: DataFrame, start_dates: list[date], half_life_days: float
) -> DataFrame:
    """Compute time-decayed line and refund counts before each start date, per customer-item pair, item and customer."""
    age = date_diff("as_of", as_date())
    weight = when(age > 0, F.pow(0.5, age / half_life_days)).otherwise(0.0)
    pairs = materialize(
        lines.withColumn("as_of", explode(lit(start_dates)))
        .filter(age > -SCORING_PERIOD.days)
        .groupBy("as_of", *CUSTOMER_ITEM_KEYS)
        .agg(
            F.sum(weight).alias("pair_lines"),
            F.sum(weight * is_refund().cast("int")).alias("pair_refunds"),
        )
    )
    for level in ("item", "customer"):
        aggregates = {
            f"{level}_lines": F.sum("pair_lines"),
            f"{level}_refunds": F.sum("pair_refunds"),
        }
        pairs = with_group_aggregates(pairs, ["as_of", f"{level}_id"], **aggregates)
    return pairs
