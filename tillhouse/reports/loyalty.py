"""Customer retention and repeat purchase reports.

Purchases are pre-aggregated to one row per customer and day or week before any window function runs. Window
partitions are therefore bounded by the date range, even for a hot key such as a guest account with a third of all orders.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_diff,
    desc,
    first,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    percentile,
    product,
    row_number,
    sort_array,
    stack,
    when,
)

from tillhouse.functions.aggregates import to_money, sum_money, safe_divide
from tillhouse.functions.dates import as_date, in_range, week_start
from tillhouse.functions.orders import is_purchase

DAYS_PER_WEEK = 7


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for each cohort of buyers, grouped by first purchase week."""
    customer_weeks = (
        orders.filter(is_purchase())
        .groupBy("customer_id", week_start().alias("week"))
        .agg(F.sum("payment_amount").alias("paid"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    week_offset = (
        (date_diff("week", "cohort_week") / DAYS_PER_WEEK)
        .cast("int")
        .alias("week_offset")
    )
    cohort_totals = customer_weeks.groupBy("cohort_week", week_offset).agg(
        count("*").alias("active_customers"), sum_money("paid").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_offset")
    return cohort_totals.withColumn(
        "cohort_size", first("active_customers").over(cohort_window)
    ).select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_customers",
        safe_divide(col("active_customers"), col("cohort_size")).alias(
            "retention_rate"
        ),
        "revenue",
        to_money(F.sum("revenue").over(cohort_window)).alias("cumulative_revenue"),
    )


def weekly_customer_flow(orders: DataFrame) -> DataFrame:
    """Count each week's new, retained and won-back buyers, and the previous week's buyers who lapsed."""
    active_weeks = (
        orders.filter(is_purchase())
        .select("customer_id", week_start().alias("week"))
        .distinct()
    )
    window = Window.partitionBy("customer_id").orderBy("week")
    customer_weeks = active_weeks.withColumns(
        {"previous": lag("week").over(window), "next": lead("week").over(window)}
    )

    following_week = date_add("week", DAYS_PER_WEEK)
    active_status = (
        when(isnull("previous"), "new")
        .when(date_diff("week", "previous") == DAYS_PER_WEEK, "retained")
        .otherwise("won_back")
    )
    lapsed_status = when(~col("next").eqNullSafe(following_week), "lapsed")
    transitions = customer_weeks.select(
        stack(lit(2), "week", active_status, following_week, lapsed_status).alias(
            "week_start", "move"
        )
    )
    statuses = ("new", "retained", "won_back", "lapsed")
    return (
        transitions.dropna()
        .groupBy("week_start")
        .agg(
            *(
                count_if(col("move") == status).alias(f"{status}_customers")
                for status in statuses
            )
        )
    )


def count_weekly_new_people(orders: DataFrame, identities: DataFrame) -> DataFrame:
    """Count each week's first-time customer ids, split into new people and repeat sign-ups.

    ``identities`` maps each ``customer_id`` to the ``group_id`` of its inferred identity.
    """
    first_weeks = (
        orders.filter(is_purchase())
        .groupBy("customer_id")
        .agg(week_start(F.min("date_time")).alias("week"))
    )
    sign_ups = (
        first_weeks.join(identities, "customer_id").groupBy("group_id", "week").count()
    )
    new_people = count_if(col("week") == col("first_week"))
    return (
        sign_ups.withColumn(
            "first_week", F.min("week").over(Window.partitionBy("group_id"))
        )
        .groupBy(col("week").alias("week_start"))
        .agg(
            F.sum("count").alias("new_ids"),
            new_people.alias("new_people"),
            (F.sum("count") - new_people).alias("repeat_ids"),
        )
    )


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Summarize the days between a customer's consecutive purchases of the same item, per item.

    Exact quantiles are cheap here because Spark keeps one counter per distinct value and the gaps are whole days.
    """
    purchases = orders.filter(is_purchase() & isnotnull("item_id"))
    purchase_days = purchases.select(
        "customer_id", "item_id", as_date().alias("day")
    ).distinct()
    window = Window.partitionBy("customer_id", "item_id").orderBy("day")
    gaps = purchase_days.withColumns(
        {
            "gap": date_diff("day", lag("day").over(window)),
            "purchase_no": row_number().over(window),
        }
    )
    quantiles = percentile("gap", [0.5, 0.9])
    return (
        gaps.filter(isnotnull("gap"))
        .groupBy("item_id")
        .agg(
            count_if(col("purchase_no") == 2).alias("repeat_customers"),
            count("*").alias("gap_count"),
            avg("gap").alias("mean_days"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def second_purchase_survival(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to a second purchase. Buyers without one are censored at ``end_date``."""
    buyers = (
        orders.filter(is_purchase() & in_range(start_date, end_date))
        .groupBy("customer_id")
        .agg(sort_array(collect_set(as_date())).alias("days"))
    )
    second_purchase_date = get("days", 1)
    duration = date_diff(
        coalesce(second_purchase_date, lit(end_date)), get("days", 0)
    ).alias("duration_days")
    durations = buyers.groupBy(duration).agg(
        count(second_purchase_date).alias("repeat_count"),
        count_if(second_purchase_date.isNull()).alias("censored_count"),
    )
    # The unpartitioned windows are safe because at most one row per day of the period remains.
    exit_count = col("repeat_count") + col("censored_count")
    curve = durations.withColumn(
        "at_risk", F.sum(exit_count).over(Window.orderBy(desc("duration_days")))
    )
    survival = product(1 - col("repeat_count") / col("at_risk")).over(
        Window.orderBy("duration_days")
    )
    return curve.select(
        "duration_days",
        "at_risk",
        "repeat_count",
        "censored_count",
        survival.alias("survival"),
    )
