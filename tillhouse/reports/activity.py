"""Site activity reports: sessionization, the purchase funnel and active customer counts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
)

from tillhouse.functions.aggregates import sum_counts, sum_money, only_if, safe_divide
from tillhouse.functions.dates import as_date, explode_date_range, in_range, minutes
from tillhouse.functions.orders import is_purchase, is_shipped
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.temporal import merge_intervals, aggregate_within_intervals
from tillhouse.scratch import materialize
from tillhouse.session import create_single_row_df

VIEW_ACTION = "view"
CART_ACTION = "cart"
SESSION_GAP_MINUTES = 30
FUNNEL_SLOT_MINUTES = 60
ACTIVE_WINDOW_DAYS = (1, 7, 28)


def sessions(activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessionize each customer's events, starting a new session after more than ``gap_minutes`` of inactivity."""
    events = activity.dropna(subset=["customer_id", "date_time"]).withColumns(
        {
            "session_start": col("date_time"),
            "session_end": col("date_time"),
            "event_count": lit(1),
        }
    )
    return merge_intervals(
        events,
        ["customer_id"],
        "session_start",
        "session_end",
        gap_minutes,
        ["event_count"],
    )


def session_conversion(
    activity: DataFrame, orders: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return each session with its order count and revenue, from its start until ``gap_minutes`` after its end."""
    checkouts = (
        orders.filter(is_purchase())
        .groupBy("customer_id", "date_time")
        .agg(count("*").alias("lines"), F.sum("payment_amount").alias("paid"))
    )
    return aggregate_within_intervals(
        sessions(activity, gap_minutes),
        checkouts,
        ["customer_id"],
        (col("session_start"), col("session_end") + minutes(gap_minutes)),
        "date_time",
        gap_minutes,
        order_count=sum_counts("lines"),
        revenue=sum_money("paid"),
    )


def build_purchase_funnel(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the customer-days per item that reach each funnel stage in sequence: view, cart, order.

    A journey (customer, item and day) converts if and only if it has a cart event between its first view and last order.
    """
    required_cols = ["customer_id", "item_id", "date_time"]
    journey_keys = ["customer_id", "item_id", "day"]
    action = col("action_name")
    events = union_by_name(
        [
            activity.filter(action.isin(VIEW_ACTION, CART_ACTION)).select(
                *required_cols, action
            ),
            orders.filter(is_shipped()).select(*required_cols),
        ]
    )
    events = materialize(
        events.dropna(subset=required_cols).withColumn("day", as_date())
    )

    journeys = events.groupBy(*journey_keys).agg(
        F.min(only_if(action == VIEW_ACTION, "date_time")).alias("first_view"),
        F.max(only_if(action == CART_ACTION, "date_time")).alias("last_cart"),
        F.max(only_if(action.isNull(), "date_time")).alias("last_order"),
    )
    viewed_journeys = aggregate_within_intervals(
        journeys.filter(isnotnull("first_view")),
        events.filter(action == CART_ACTION)
        .select(*journey_keys, "date_time")
        .distinct(),
        journey_keys,
        (col("first_view"), col("last_order")),
        "date_time",
        FUNNEL_SLOT_MINUTES,
        carts_before_order=count("date_time"),
    )
    return (
        viewed_journeys.groupBy("item_id")
        .agg(
            count("*").alias("viewed"),
            count_if(col("last_cart") >= col("first_view")).alias("carted"),
            count_if(col("carts_before_order") > 0).alias("ordered"),
        )
        .withColumn("conversion_rate", safe_divide(col("ordered"), col("viewed")))
    )


def rolling_active_customers(
    logs: Sequence[DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Return exact distinct customer counts across all logs for the 1, 7 and 28 days ending on each date.

    On any date, only a customer's latest active day is counted. Each active day therefore covers the dates until the
    customer's next one, which turns the distinct counts into sums over a histogram of active days and gap lengths.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    active_days = (
        union_by_name(log.select("customer_id", "date_time") for log in logs)
        .filter(
            isnotnull("customer_id")
            & in_range(start_date - timedelta(max_window_days - 1), end_date)
        )
        .select("customer_id", as_date().alias("day"))
        .distinct()
    )
    days_until_next = date_diff(
        lead("day").over(Window.partitionBy("customer_id").orderBy("day")), "day"
    )
    coverage = (
        active_days.withColumn("stands", least(days_until_next, lit(max_window_days)))
        .groupBy("day", "stands")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("stands") - 1)))
        .withColumn("activity_date", date_add("day", col("age")))
        .filter(col("activity_date").between(start_date, end_date))
    )
    date_spine = create_single_row_df(active_days.sparkSession).select(
        explode_date_range(start_date, end_date).alias("activity_date")
    )
    return (
        union_by_name([coverage, date_spine])
        .groupBy("activity_date")
        .agg(
            *(
                sum_counts(only_if(col("age") < days, "count")).alias(f"active_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            )
        )
        .withColumn(
            "stickiness",
            safe_divide(col("active_1d"), col(f"active_{max_window_days}d")),
        )
    )
