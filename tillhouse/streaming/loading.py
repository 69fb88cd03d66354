"""Streaming loads into warehouse tables.

Rows are appended only if they are not already in the target table, so batch retries are idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc_nulls_last, isnull, lit, when

from tillhouse.functions.dates import date_literals, minutes
from tillhouse.mart.dimensions import CUSTOMER
from tillhouse.operators.joins import null_safe_join, find_orphan_rows, union_by_name
from tillhouse.operators.ranking import keep_first
from tillhouse.schemas import CUSTOMERS, MART, ORDERS, STAGING, TableSpec
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, collect_distinct_days
from tillhouse.staging.cleaning import clean_batches, with_load_dates
from tillhouse.streaming.batches import (
    process_available,
    process_deduplicated,
    read_parquet_stream,
)
from tillhouse.streaming.tables import BatchLog

ALLOWED_LATENESS_MINUTES = 24 * 60

LATE_ORDERS = TableSpec(
    STAGING,
    "late_orders",
    {
        **ORDERS.columns,
        "loaded_on": "date",
        "horizon": "timestamp_ntz",
        "reason": "string",
    },
)
CUSTOMER_SOURCES = TableSpec(
    MART, "d_customer_source", {"customer_id": "bigint", "source_id": "bigint"}
)


def stage_orders(increments_df: DataFrame, warehouse: Warehouse, folder: str) -> None:
    """Stage the first row per business key from a stream of increments, dropping duplicates however late they arrive.

    Deduplication state is kept in ``folder``, so batches never scan the full staging table. The state is seeded with
    the keys already staged when the stream first starts; after that, the stream must be the table's only writer.
    """
    staging = warehouse.table(ORDERS.staging)
    seed_keys = BatchLog(
        warehouse.spark,
        f"{folder}/earlier",
        {"uniq_id": "string", "is_staged": "boolean"},
    )
    seed_keys.write(staging.read("uniq_id", lit(True).alias("is_staged")), 0)

    def append_new_orders(deduped_df: DataFrame, _: int) -> None:
        new_df = with_load_dates(
            ORDERS, deduped_df.filter(isnull("is_staged")), col("business_date")
        )
        in_load_dates = col("loaded_on").isin(
            date_literals(collect_distinct_days(new_df, "loaded_on") - {None})
        )
        retry_filter = staging.in_days(
            collect_distinct_days(new_df, "business_date")
        ) & (in_load_dates | isnull("loaded_on"))
        staging.append_missing(
            new_df.drop("id", "is_staged"), ["uniq_id"], among=retry_filter
        )

    seeded_df = union_by_name(
        [
            increments_df,
            read_parquet_stream(
                warehouse.spark,
                seed_keys.folder,
                seed_keys.spec.columns,
                batch_bytes=None,
            ),
        ]
    )
    sort_order = [desc_nulls_last("is_staged"), "business_date", "id"]
    process_deduplicated(
        seeded_df, f"{folder}/checkpoint", append_new_orders, order=sort_order
    )


def add_customers(
    orders: DataFrame, warehouse: Warehouse, checkpoint: str, run_date: date
) -> None:
    """Insert new customers into the dimension using their first order's attributes, and record that order's ID."""
    customers = warehouse.table(CUSTOMERS)
    sources = warehouse.table(CUSTOMER_SOURCES)

    def append_new_customers(batch_df: DataFrame, _: int) -> None:
        new_df = materialize(
            find_orphan_rows(
                keep_first(batch_df, ["customer_id"], ["id"]),
                customers.read(),
                "customer_id",
            )
        )
        # Write the source order ID first: once a customer is inserted, a retried batch no longer treats them as new.
        sources.append_missing(
            new_df.select("customer_id", col("id").alias("source_id")), ["customer_id"]
        )
        customers.append(
            new_df.select(*CUSTOMER.columns, lit(run_date).alias("added_on"))
        )

    process_available(
        orders.select("id", *CUSTOMER.columns), checkpoint, append_new_customers
    )


def read_added_customers(warehouse: Warehouse) -> DataFrame:
    """Return the customers inserted by ``add_customers``, with the originating order's ID as ``source_id``."""
    sources_df = warehouse.table(CUSTOMER_SOURCES).read()
    return (
        warehouse.table(CUSTOMERS)
        .read(*CUSTOMER.columns)
        .join(sources_df, "customer_id")
    )


def route_late_orders(
    increments_df: DataFrame,
    warehouse: Warehouse,
    folder: str,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
) -> None:
    """Stage on-time orders from a stream of daily files, and route late or undated orders to a side table.

    A file's watermark (``horizon``) is the max event time in all earlier files minus the allowed lateness. Spark's own
    watermark would drop late rows and vary with batch size, so each file's max event time is stored in ``folder``.
    """
    staging = warehouse.table(ORDERS.staging)
    late_orders = warehouse.table(LATE_ORDERS)
    max_event_times = BatchLog(
        warehouse.spark,
        f"{folder}/marks",
        {"loaded_on": "date", "latest": "timestamp_ntz"},
    )
    join_keys = ["loaded_on", "uniq_id"]

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_load_dates = col("loaded_on").isin(
            date_literals(collect_distinct_days(batch_df, "business_date"))
        )
        routed_df = union_by_name(
            table.read(*join_keys).filter(in_load_dates)
            for table in (staging, late_orders)
        )
        new_df = materialize(
            null_safe_join(
                clean_batches(ORDERS, batch_df), routed_df, join_keys, "left_anti"
            )
        )
        max_event_times.write(
            new_df.groupBy("loaded_on").agg(F.max("date_time").alias("latest")),
            batch_id,
        )

        watermarked_df = new_df.join(
            broadcast(_compute_watermarks(max_event_times.read(), lateness_minutes)),
            "loaded_on",
        )
        reason = when(isnull("date_time"), "undated").when(
            col("date_time") < col("horizon"), "late"
        )
        late_orders.append(
            watermarked_df.withColumn("reason", reason)
            .filter(reason.isNotNull())
            .select(*LATE_ORDERS.columns)
        )
        staging.append(watermarked_df.filter(reason.isNull()).drop("horizon"))

    process_available(increments_df, f"{folder}/checkpoint", route_batch)


def _compute_watermarks(
    max_event_times_df: DataFrame, lateness_minutes: int
) -> DataFrame:
    """Compute each file's watermark. One row per business date keeps the unpartitioned window and broadcast small."""
    files_df = max_event_times_df.groupBy("loaded_on").agg(
        F.max("latest").alias("latest")
    )
    preceding_window = Window.orderBy("loaded_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return files_df.select(
        "loaded_on",
        (F.max("latest").over(preceding_window) - minutes(lateness_minutes)).alias(
            "horizon"
        ),
    )
