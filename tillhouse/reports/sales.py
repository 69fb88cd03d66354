"""Revenue and refund reports by period, city and item."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    grouping_id,
    isnotnull,
    lag,
    map_from_entries,
    struct,
    try_element_at,
)

from tillhouse.functions.aggregates import (
    max_by_weight,
    to_money,
    sum_money,
    only_if,
    safe_divide,
)
from tillhouse.functions.dates import (
    as_date,
    explode_date_range,
    in_range,
    month_start,
    week_start,
)
from tillhouse.functions.orders import is_refund, is_shipped, signed_amount
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.temporal import asof_join
from tillhouse.schemas import MART, TOTAL_TYPE, TableSpec

SALES_CUBE = TableSpec(
    MART,
    "s_sales_cube",
    {
        "rollup_level": "int",
        "week_start": "date",
        "city_id": "bigint",
        "item_id": "bigint",
        "line_count": "bigint",
        "customer_count": "bigint",
        "net_revenue": TOTAL_TYPE,
    },
)


def sales_cube(orders: DataFrame) -> DataFrame:
    """Aggregate sales for every grouping set of week, city and item.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for week, 2 for city and 1 for item.
    """
    return (
        orders.withColumns({"week_start": week_start(), "net": signed_amount()})
        .cube("week_start", "city_id", "item_id")
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            count("*").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
            sum_money("net").alias("net_revenue"),
        )
        .select(*SALES_CUBE.columns)
    )


def top_items_per_city(
    orders: DataFrame, cities: DataFrame, items: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` items by net revenue per city and week. Names are joined after ranking."""
    revenue = (
        orders.dropna(subset=["city_id", "item_id", "date_time", "payment_amount"])
        .groupBy(week_start().alias("week_start"), "city_id", "item_id")
        .agg(sum_money(signed_amount()).alias("net_revenue"))
    )
    return (
        top_n_per_group(
            revenue, ["week_start", "city_id"], [desc("net_revenue"), "item_id"], top_n
        )
        .join(
            cities.groupBy("city_id").agg(F.min("city_name").alias("city_name")),
            "city_id",
            "left",
        )
        .join(
            items.groupBy("item_id").agg(F.min("item_name").alias("item_name")),
            "item_id",
            "left",
        )
        .select(
            "week_start",
            "city_id",
            "place",
            "city_name",
            "item_id",
            "item_name",
            "net_revenue",
        )
    )


def item_revenue_trend(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return daily net revenue per item with a rolling 7-day total, running total and week-over-week change.

    Each item's daily totals are collected into a map with at most one entry per day. Every date in the range is
    looked up in that map, and dates without orders are filled with zero.
    """
    daily_revenue = (
        orders.filter(isnotnull("item_id") & in_range(start_date, end_date))
        .groupBy("item_id", as_date().alias("day"))
        .agg(F.sum(signed_amount()).alias("net"))
        .groupBy("item_id")
        .agg(map_from_entries(collect_list(struct("day", "net"))).alias("by_day"))
        .withColumn("sale_date", explode_date_range(start_date, end_date))
        .select(
            "item_id",
            "sale_date",
            to_money(try_element_at("by_day", "sale_date")).alias("net_revenue"),
        )
    )
    window = Window.partitionBy("item_id").orderBy("sale_date")
    revenue = col("net_revenue")
    return daily_revenue.withColumns(
        {
            "revenue_7d": to_money(F.sum(revenue).over(window.rowsBetween(-6, 0))),
            "running_revenue": to_money(
                F.sum(revenue).over(window.rowsBetween(Window.unboundedPreceding, 0))
            ),
            "week_change": (revenue - lag(revenue, 7).over(window)).cast(TOTAL_TYPE),
        }
    )


def item_refund_rates(orders: DataFrame) -> DataFrame:
    """Aggregate shipped and refunded lines and amounts per item and month. Refunds count in the month they occur."""
    return (
        orders.dropna(subset=["item_id", "date_time"])
        .filter(is_shipped() | is_refund())
        .groupBy("item_id", month_start().alias("month_start"))
        .agg(
            count_if(is_shipped()).alias("shipped_lines"),
            count_if(is_refund()).alias("refunded_lines"),
            sum_money(only_if(is_shipped(), "payment_amount")).alias("shipped_amount"),
            sum_money(only_if(is_refund(), "payment_amount")).alias("refunded_amount"),
            count_distinct(only_if(is_refund(), "customer_id")).alias(
                "refunding_customers"
            ),
        )
        .withColumn(
            "refund_rate", safe_divide(col("refunded_lines"), col("shipped_lines"))
        )
    )


def match_refunds(orders: DataFrame) -> DataFrame:
    """Match each refund to the latest sale at or before it for the same customer and item.

    The sale columns are null for unmatched refunds.
    """
    join_keys = ["customer_id", "item_id"]
    refunds = orders.filter(is_refund()).select(
        *join_keys,
        "date_time",
        col("uniq_id").alias("refund_key"),
        col("payment_amount").alias("refund_amount"),
    )
    sales = orders.filter(is_shipped()).select(
        *join_keys,
        "date_time",
        "id",
        col("uniq_id").alias("sale_key"),
        col("date_time").alias("sale_time"),
        col("payment_amount").alias("sale_amount"),
    )
    return asof_join(refunds, sales, join_keys, "date_time", tiebreak=["id"]).select(
        "refund_key",
        *join_keys,
        "refund_amount",
        "sale_key",
        "sale_time",
        "sale_amount",
        date_diff(as_date(), as_date("sale_time")).alias("days_to_refund"),
    )


def research_vs_sales(research: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare spend reported by market research with net sales per city, adding the capture rate and top segment."""
    research_by_city = (
        research.filter(isnotnull("city_id"))
        .groupBy("city_id", "segment")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("city_id")
        .agg(
            F.sum("amount").alias("reported"),
            max_by_weight("segment", "amount").alias("top_segment"),
        )
    )
    sales_by_city = (
        orders.filter(isnotnull("city_id"))
        .groupBy("city_id")
        .agg(F.sum(signed_amount()).alias("net"))
    )
    return research_by_city.join(sales_by_city, "city_id", "full").select(
        "city_id",
        to_money("reported").alias("research_amount"),
        to_money("net").alias("net_revenue"),
        safe_divide(to_money("net"), col("reported")).alias("capture_rate"),
        "top_segment",
    )
