"""Slowly changing dimension for customer name and city: current state (SCD Type 1) and history (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, struct, when

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ranking import keep_first
from tillhouse.operators.skew import latest, total, with_running_aggregates_per_key
from tillhouse.schemas import CUSTOMERS, MART, TableSpec
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

TRACKED_ATTRIBUTES = ("first_name", "last_name", "city_id")

CUSTOMER_HISTORY = TableSpec(
    MART,
    "d_customer_history",
    {
        "customer_id": "bigint",
        "version_no": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "order_count": "bigint",
    },
)


def upsert_customers(
    warehouse: Warehouse, orders_df: DataFrame, run_date: date
) -> DataFrame:
    """Upsert exactly one row per customer from their latest order, ignoring orders without a timestamp.

    Return each upserted ``customer_id`` with its ``outcome``: replaced or inserted.
    """
    table = warehouse.table(CUSTOMERS)
    latest_df = keep_first(
        _filter_valid_orders(orders_df),
        ["customer_id"],
        [desc("date_time"), desc("id")],
    )
    existing_df = (
        table.read()
        .groupBy("customer_id")
        .agg(F.min("added_on").alias("added_on"), count("*").alias("rows"))
    )
    is_existing = isnotnull("rows")
    changes_df = materialize(
        latest_df.join(existing_df, "customer_id", "left").select(
            "customer_id",
            *TRACKED_ATTRIBUTES,
            when(is_existing, col("added_on")).otherwise(run_date).alias("added_on"),
            when(is_existing, "replaced").otherwise("inserted").alias("outcome"),
        )
    )
    table.upsert(changes_df.drop("outcome"), "customer_id")
    return changes_df.select("customer_id", "outcome")


def build_customer_history(orders_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per run of a customer's consecutive orders with the same name and city.

    The first pass finds the orders that start a version and their positions. The second scans only those boundaries:
    each one closes the previous version, and the difference in position is that version's order count.
    """
    valid_df = materialize(
        _filter_valid_orders(orders_df).select(
            "customer_id", "date_time", "id", struct(*TRACKED_ATTRIBUTES).alias("state")
        )
    )
    numbered_df = with_running_aggregates_per_key(
        valid_df,
        ["customer_id"],
        ["date_time", "id"],
        before=latest(col("state")),
        position=total(lit(1)),
    )
    starts_df = numbered_df.filter(~col("state").eqNullSafe(col("before"))).drop(
        "id", "before"
    )
    ends_df = valid_df.groupBy("customer_id").agg(count("*").alias("position"))
    boundaries_df = with_running_aggregates_per_key(
        union_by_name([starts_df, ends_df]),
        ["customer_id"],
        ["position"],
        opened=latest(struct("state", "date_time", "position")),
        version_no=total(lit(1)),
    )
    return boundaries_df.filter(col("version_no") > 0).select(
        "customer_id",
        "version_no",
        "opened.state.*",
        col("opened.date_time").alias("valid_from"),
        col("date_time").alias("valid_to"),
        (col("position") - col("opened.position")).alias("order_count"),
    )


def _filter_valid_orders(orders_df: DataFrame) -> DataFrame:
    return orders_df.dropna(subset=["customer_id", "date_time"])
