"""Retention metrics for new, returning and refunded customers per item.

The daily fact is defined as a join, on customer and item, between the full order history and the business date's
sales. The join fan-out multiplies counts and totals, and revenue sums distinct totals, so customers with equal
totals contribute once. These values are computed from one aggregate per customer and item, without running the join.
``build_weekly_retention`` uses the conventional definition: calendar weeks and plain sums.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.functions.aggregates import only_if
from tillhouse.functions.dates import as_date, iso_week, iso_year, is_on_day, week_start
from tillhouse.functions.orders import is_refund, signed_amount
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.joins import maybe_sharing_keys, find_orphan_rows
from tillhouse.schemas import AMOUNT_TYPE, ITEMS, MART, RETENTION, TableSpec
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# The ``period_name`` of every retention row; ``period_id`` is the ISO week.
PERIOD_NAME = "weekly"

RETENTION_HISTORY = TableSpec(
    MART,
    "f_customer_retention_history",
    {**RETENTION.columns, "business_date": "date"},
    partition="business_date",
)


class CustomerGroup(NamedTuple):
    """The output column names and membership condition for one group of an item's customers."""

    count: str
    revenue: str
    member: Column


def define_customer_groups(
    order_count: Column, refund_count: Column
) -> list[CustomerGroup]:
    """Define the new (one order), returning (multiple orders) and refunded groups. The last overlaps the others."""
    return [
        CustomerGroup("new_customers_count", "new_customers_revenue", order_count == 1),
        CustomerGroup(
            "returning_customers_count", "returning_customers_revenue", order_count > 1
        ),
        CustomerGroup(
            "refunded_customer_count", "customers_refunded", refund_count > 0
        ),
    ]


def prefilter_pair_orders(orders: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Filter orders to the customer-item pairs in ``daily_sales``, allowing a few false positives.

    The daily fact needs only these orders. Filtering at the scan avoids shuffling the rest of the history.
    """
    return maybe_sharing_keys(orders, daily_sales, ["customer_id", "item_id"])


def aggregate_pair_history(orders: DataFrame, day: date) -> DataFrame:
    """Compute all-time and daily aggregates, and their products, per customer-item pair with an order on ``day``.

    Non-null ``uniq_id`` values must be unique in ``orders``, as they are in staging.
    """
    pairs = orders.groupBy("customer_id", "item_id").agg(
        *_history_count_columns(),
        count_if(is_on_day(day)).alias("day_lines"),
        F.sum(when(is_on_day(day), signed_amount())).alias("day_net"),
        F.max("date_time").alias("order_date"),
    )
    return pairs.filter(col("day_lines") > 0).select("*", *_pair_metric_columns())


def summarize_customer_items(orders: DataFrame, day: date) -> DataFrame:
    """Summarize each non-null customer-item pair with an order on ``day``. ``refunded_amount`` is a refund count."""
    pairs = aggregate_pair_history(
        orders.dropna(subset=["customer_id", "item_id"]), day
    )
    return pairs.select(
        "customer_id",
        "item_id",
        "order_count",
        "refunded_amount",
        "total_payment",
        "order_date",
    )


def build_customer_retention(orders: DataFrame, day: date) -> DataFrame:
    """Build the retention fact for one business date, excluding items that a buyer from that date reordered later."""
    item_metrics = _aggregate_customer_groups(
        summarize_customer_items(orders, day), ["item_id"]
    )
    return item_metrics.filter(is_on_day(day, "order_date")).select(*RETENTION.columns)


def build_retention_history(orders: DataFrame) -> DataFrame:
    """Build the point-in-time retention fact for every historical date.

    Running totals are computed over one row per customer, item and day, so the largest window partition is bounded
    by the number of days.
    """
    daily = (
        orders.dropna(subset=["customer_id", "item_id", "date_time"])
        .groupBy("customer_id", "item_id", as_date().alias("business_date"))
        .agg(
            *_history_count_columns(),
            F.count("*").alias("day_lines"),
            F.sum(signed_amount()).alias("day_net"),
        )
    )
    pair_window = Window.partitionBy("customer_id", "item_id").orderBy("business_date")
    history = daily.withColumns(
        {
            name: F.sum(name).over(pair_window)
            for name in ("lines", "keyed_lines", "refunds")
        }
    )
    pairs = history.select(
        "business_date",
        "item_id",
        *_pair_metric_columns(),
        col("business_date").alias("order_date"),
    )
    return _aggregate_customer_groups(pairs, ["business_date", "item_id"]).select(
        "business_date", *RETENTION.columns
    )


def build_weekly_retention(orders: DataFrame) -> DataFrame:
    """Build retention metrics per ISO week and item, classifying customers by that week's orders only."""
    customers = (
        orders.dropna(subset=["customer_id", "item_id", "date_time"])
        .groupBy(week_start().alias("week"), "item_id", "customer_id")
        .agg(
            F.count("*").alias("lines"),
            count_if(is_refund()).alias("refunds"),
            F.sum(signed_amount()).alias("net"),
        )
    )
    groups = define_customer_groups(col("lines"), col("refunds"))
    weekly_metrics = customers.groupBy("week", "item_id").agg(
        *(count_if(group.member).alias(group.count) for group in groups),
        *(
            F.sum(only_if(group.member, "net")).cast(AMOUNT_TYPE).alias(group.revenue)
            for group in groups
        ),
    )
    return _with_period(weekly_metrics, "week").select(
        iso_year("week").alias("period_year"), *RETENTION.columns
    )


def store_retention(warehouse: Warehouse, rows: DataFrame) -> int:
    """Validate item references, overwrite the fact table and return the row count. ``rows`` must be materialized."""
    validate_item_references(warehouse, rows)
    return warehouse.table(RETENTION).overwrite(rows)


def validate_item_references(warehouse: Warehouse, rows: DataFrame) -> None:
    """Enforce the foreign key from retention rows to the item dimension."""
    if orphan := find_orphan_rows(
        rows, warehouse.table(ITEMS).read(), "item_id"
    ).first():
        raise ConstraintViolation(
            f"{RETENTION.name} refers to item {orphan.item_id}, which {ITEMS.name} lacks"
        )


def delete_items(warehouse: Warehouse, items: DataFrame) -> None:
    """Delete items and their retention rows. Fact rows are deleted first so an interrupted run leaves no orphans."""
    ids_to_delete = materialize(items.select("item_id").distinct())
    for spec in (RETENTION, ITEMS):
        warehouse.table(spec).delete_keys(ids_to_delete, "item_id")
    validate_item_references(warehouse, warehouse.table(RETENTION).read())


def _history_count_columns() -> list[Column]:
    return [
        F.count("*").alias("lines"),
        F.count("uniq_id").alias("keyed_lines"),
        F.count(only_if(is_refund(), "uniq_id")).alias("refunds"),
    ]


def _pair_metric_columns() -> list[Column]:
    return [
        (col("keyed_lines") * col("day_lines")).alias("order_count"),
        col("refunds").alias("refunded_amount"),
        (col("lines") * col("day_net")).alias("total_payment"),
    ]


def _aggregate_customer_groups(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the customers and sum the distinct ``total_payment`` values of each group.

    Pre-aggregating by ``total_payment`` deduplicates for all three groups at once, avoiding the row expansion that
    three ``sum_distinct`` calls would cause.
    """
    groups = define_customer_groups(col("order_count"), col("refunded_amount"))
    latest_order_date = F.max("order_date").alias("order_date")
    distinct_totals = pairs.groupBy(*keys, "total_payment").agg(
        latest_order_date,
        *(count_if(group.member).alias(group.count) for group in groups),
    )
    item_metrics = distinct_totals.groupBy(*keys).agg(
        latest_order_date,
        *(
            F.sum(only_if(col(group.count) > 0, "total_payment")).alias(group.revenue)
            for group in groups
        ),
        *(F.sum(group.count).alias(group.count) for group in groups),
    )
    return _with_period(item_metrics, "order_date")


def _with_period(rows: DataFrame, date_col: str) -> DataFrame:
    return rows.withColumns(
        {"period_name": lit(PERIOD_NAME), "period_id": iso_week(date_col)}
    )
