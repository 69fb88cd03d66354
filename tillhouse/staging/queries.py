"""Staging jobs, replayed from a snapshot folder in a temporary warehouse."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillhouse.functions.dates import date_literals
from tillhouse.operators.joins import null_safe_join, union_by_name
from tillhouse.schemas import ACTIVITY, LOGS, ORDERS, PRICES, RESEARCH, TOTAL_TYPE, Feed
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshot import FIRST_INCREMENT_DAY, Snapshot
from tillhouse.sources.warehouse import Warehouse, collect_distinct_days
from tillhouse.staging.cleaning import clean_delivery, clean_batches
from tillhouse.staging.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from tillhouse.staging.increments import replace_day
from tillhouse.staging.inferred import stage_inferred
from tillhouse.staging.maintenance import daily_volumes, delete_range, merge_increments

logger = logging.getLogger(__name__)


def stage_order_log(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stage the full order export, deduplicated by business key, and return the staged rows."""
    staging = Warehouse.temporary(spark).table(ORDERS.staging)
    logger.info(
        "Staged %d orders",
        staging.append(clean_delivery(ORDERS, Snapshot(spark, folder).export(ORDERS))),
    )
    return staging.read(*ORDERS.columns, "business_date")


def stage_order_increment(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Overwrite one day of staged orders with its increment and return all staged orders."""
    return _replace_day(Snapshot(spark, folder), ORDERS, day)


def stage_activity_increment(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Overwrite one day of staged site activity with its increment and return all staged events."""
    return _replace_day(Snapshot(spark, folder), ACTIVITY, day)


def stage_research_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every day of the keyless research feed, then reload the first day, which adds no duplicates."""
    snapshot = Snapshot(spark, folder)
    staging = snapshot.restore([RESEARCH]).table(RESEARCH.staging)
    batches_df = clean_batches(RESEARCH, snapshot.increments(RESEARCH))
    if days := collect_distinct_days(batches_df, "business_date"):
        staging.replace_days(batches_df, days)
        staging.replace_days(
            batches_df.filter(col("business_date") == min(days)), [min(days)]
        )
    return staging.read(*RESEARCH.columns, "business_date")


def merge_order_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all order increments into staging by business key and return the final table."""
    snapshot = Snapshot(spark, folder)
    staging = snapshot.restore([ORDERS]).table(ORDERS.staging)
    merge_increments(
        staging, materialize(clean_batches(ORDERS, snapshot.increments(ORDERS)))
    )
    return staging.read(
        *ORDERS.columns, "loaded_on", coalesce("versions", lit(1)).alias("versions")
    )


def append_order_increments(
    spark: SparkSession, folder: str, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Append each day's orders to an empty staging table, skipping any batch that contains an existing key.

    This load is for insert-only tables, whose partitions are never overwritten. Returns the staged rows.
    """
    staging = Warehouse.temporary(spark).table(ORDERS.staging)
    batches_df = materialize(
        clean_batches(ORDERS, Snapshot(spark, folder).increments(ORDERS))
    )
    for day in sorted(
        day
        for day in collect_distinct_days(batches_df, "loaded_on")
        if start <= day <= end
    ):
        if (
            staging.append_unique(batches_df.filter(col("loaded_on") == day), "uniq_id")
            is None
        ):
            logger.warning("Skipped the orders of %s, which repeat a stored key", day)
    return staging.read(*ORDERS.columns, "loaded_on")


def delete_date_range(
    spark: SparkSession,
    folder: str,
    start: date | datetime = date(2024, 12, 24),
    end: date | datetime = date(2024, 12, 31),
) -> DataFrame:
    """Delete a date range from both staged logs and return the remaining row and customer counts per day."""
    warehouse = Snapshot(spark, folder).restore(LOGS)
    tables = [warehouse.table(log.staging) for log in LOGS]
    for table in tables:
        delete_range(table, start, end)
    return union_by_name(map(daily_volumes, tables))


def delete_time_range(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2024, 12, 24, 12),
    end: datetime = datetime(2024, 12, 31),
) -> DataFrame:
    """Delete staged orders between two timestamps and return the remaining row and customer counts per day."""
    staging = Snapshot(spark, folder).restore([ORDERS]).table(ORDERS.staging)
    delete_range(staging, start, end)
    return daily_volumes(staging)


def stage_inferred_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the shops' research and price files using inferred schemas and return the staged cell values."""
    warehouse = Warehouse.temporary(spark)
    lines_df = Snapshot(spark, folder).shop_lines()
    loads = run_concurrently(
        spark,
        (
            partial(stage_inferred, warehouse, lines_df, feed)
            for feed in (RESEARCH, PRICES)
        ),
    )
    for load in loads:
        logger.info("Staged %d rows in %s", load.rows_written, load.table.name)
    return union_by_name(load.cells() for load in loads)


def compact_staged_logs(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append every delivery of both logs, compact their small files, and return daily totals and file counts."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(LOGS)
    return union_by_name(
        run_concurrently(
            spark,
            (
                partial(_compacted, snapshot, warehouse, log, target_bytes)
                for log in LOGS
            ),
        )
    )


def _compacted(
    snapshot: Snapshot, warehouse: Warehouse, log: Feed, target_bytes: int
) -> DataFrame:
    table = warehouse.table(log.staging)
    batches_df = materialize(clean_batches(log, snapshot.increments(log)))
    for day in date_literals(collect_distinct_days(batches_df, "loaded_on")):
        table.append(batches_df.filter(col("loaded_on") == day))
    before_df = materialize(
        get_partition_file_stats(table).select(
            "business_date", col("files").alias("files_before")
        )
    )
    compact(table, target_bytes)

    after_df = get_partition_file_stats(table).select(
        "business_date", col("files").alias("files_after")
    )
    amount_total = (
        F.sum("payment_amount") if "payment_amount" in log.columns else lit(None)
    )
    daily_stats = table.read().groupBy(
        lit(log.name).alias("table_name"), "business_date"
    )
    daily_stats = daily_stats.agg(
        count("*").alias("row_count"),
        count_distinct("uniq_id").alias("key_count"),
        amount_total.cast(TOTAL_TYPE).alias("amount_total"),
    )
    for file_counts_df in (before_df, after_df):
        daily_stats = null_safe_join(
            daily_stats, file_counts_df, ["business_date"], "inner"
        )
    return daily_stats.withColumnRenamed("business_date", "log_date")


def _replace_day(snapshot: Snapshot, log: Feed, day: date) -> DataFrame:
    staging = snapshot.restore([log]).table(log.staging)
    replace_day(
        staging,
        materialize(clean_delivery(log, snapshot.increment(log, day), day)),
        day,
    )
    return staging.read(*log.columns)
