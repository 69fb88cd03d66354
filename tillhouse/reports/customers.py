"""Customer-level reports: revenue concentration, RFM scores, overview and identity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    isnotnull,
    lit,
    lower,
    nullif,
    nullifzero,
    trim,
    when,
)

from tillhouse.functions.aggregates import (
    sum_counts,
    max_by_weight,
    sum_money,
    safe_divide,
)
from tillhouse.functions.dates import as_date, as_timestamp
from tillhouse.functions.orders import is_purchase, is_refund, is_shipped, signed_amount
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.skew import (
    total,
    with_group_aggregates,
    with_running_aggregates,
)
from tillhouse.scratch import materialize

SCORE_LEVELS = 5
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank customers with positive net revenue and add their cumulative revenue share and ABC class."""
    customers = materialize(
        orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(sum_money(signed_amount()).alias("net_revenue"))
        .filter(col("net_revenue") > 0)
    )
    revenue = col("net_revenue")
    total_revenue = lit(customers.agg(sum_money(revenue)).first()[0])
    ranked = with_running_aggregates(
        customers,
        [],
        [revenue.desc(), "customer_id"],
        ahead=total(lit(1)),
        revenue_ahead=total(revenue),
    )
    scaled_preceding_revenue = col("revenue_ahead").cast("decimal(30,2)") * 100
    return ranked.select(
        "customer_id",
        "net_revenue",
        (col("ahead") + 1).alias("place"),
        safe_divide(col("revenue_ahead") + revenue, total_revenue).alias(
            "cumulative_share"
        ),
        when(scaled_preceding_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def compute_rfm_metrics(
    orders: DataFrame, cutoff_date: date, amount: Column
) -> DataFrame:
    """Compute each buyer's recency in days, frequency (distinct purchase days) and spend before ``cutoff_date``."""
    return (
        orders.filter(is_purchase() & (col("date_time") < as_timestamp(cutoff_date)))
        .groupBy("customer_id")
        .agg(
            date_diff(lit(cutoff_date), as_date(F.max("date_time"))).alias(
                "recency_days"
            ),
            count_distinct(as_date()).alias("frequency"),
            sum_money(amount).alias("spend"),
        )
    )


def compute_rfm_scores(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, based on the share of buyers with a worse value.

    Score thresholds come from the exact distribution of each metric. Only those thresholds (at most fifteen) are
    collected to the driver, and customers are scored against them without a sort or join.
    """
    customers = materialize(
        compute_rfm_metrics(orders, cutoff_date, col("payment_amount"))
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("spend"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    distribution = with_running_aggregates(
        metric_values.groupBy("score", "merit").count(),
        ["score"],
        ["merit"],
        worse=total(col("count")),
    )
    level = 1 + call_function(
        "div", col("worse") * SCORE_LEVELS, lit(max(customers.count(), 1))
    )
    thresholds = (
        distribution.groupBy("score", level.alias("level"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    scores = dict.fromkeys(metrics, lit(1))
    for row in sorted(thresholds):
        scores[row.score] = when(metrics[row.score] >= row.lowest, row.level).otherwise(
            scores[row.score]
        )
    return customers.withColumns(scores)


def customer_overview(
    orders: DataFrame, activity: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Summarize orders, refunds, site activity and dimension membership per customer.

    Orders and activity are pre-aggregated at a finer grain, and one aggregation over the union of all sources
    replaces three outer joins.
    """
    orders_by_item = orders.groupBy("customer_id", "item_id").agg(
        count("*").alias("lines"),
        count_if(is_refund()).alias("refunds"),
        nullifzero(count_if(is_shipped())).alias("shipped"),
        F.sum(signed_amount()).alias("net"),
        F.max("date_time").alias("ordered_at"),
    )
    activity_by_day = activity.groupBy("customer_id", as_date().alias("day")).agg(
        count("*").alias("events"), F.max("date_time").alias("seen_at")
    )
    return (
        union_by_name(
            [
                orders_by_item,
                activity_by_day,
                customer_dim.select("customer_id", lit(True).alias("stored")),
            ]
        )
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            (count("stored") > 0).alias("in_dimension"),
            sum_counts("lines").alias("order_count"),
            sum_counts("refunds").alias("refund_count"),
            sum_money("net").alias("net_revenue"),
            sum_counts("events").alias("event_count"),
            count("day").alias("active_days"),
            F.max("ordered_at").alias("last_order"),
            F.max("seen_at").alias("last_event"),
            max_by_weight("item_id", "shipped").alias("top_item"),
        )
    )


def resolve_identities(orders: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Group customer ids that share a match key (name and city), directly or transitively.

    Each id is linked only to the minimum id for each of its match keys. This yields the same connected components as
    linking all ids that share a key, with one edge per id and key instead of one per pair of ids.
    """
    first_name, last_name = (
        nullif(lower(trim(name)), lit("")).alias(name)
        for name in ("first_name", "last_name")
    )
    identity_records = materialize(
        union_by_name(
            source.select("customer_id", first_name, last_name, "city_id")
            for source in (orders, customer_dim)
        )
        .filter(isnotnull("customer_id"))
        .distinct()
    )
    edges = with_group_aggregates(
        identity_records.dropna(),
        ["first_name", "last_name", "city_id"],
        lowest=F.min("customer_id"),
    )
    components = connected_components(edges, "customer_id", "lowest").toDF(
        "customer_id", "group_id"
    )
    customer_groups = materialize(
        union_by_name([identity_records.select("customer_id"), components])
        .groupBy("customer_id")
        .agg(coalesce(F.min("group_id"), "customer_id").alias("group_id"))
    )
    return with_group_aggregates(customer_groups, ["group_id"], group_size=count("*"))
