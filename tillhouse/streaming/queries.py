"""Streaming jobs, replayed from a snapshot folder.

The snapshot is delivered in ``waves`` chunks. After each wave, the job resumes from its checkpoint, processes the new
data and stops, so results exercise restart recovery. A wave's files arrive together and are never split across batches.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import date_literals
from tillhouse.schemas import (
    ACTIVITY,
    CALENDAR,
    CUSTOMERS,
    LINE_COLUMNS,
    ORDERS,
    TableSpec,
)
from tillhouse.scratch import create_scratch_dir
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import Landing
from tillhouse.sources.snapshot import SHOP_LINES, UPLOAD_LINES, Snapshot
from tillhouse.sources.uploads import UPLOADED_ORDERS
from tillhouse.sources.warehouse import Warehouse, collect_distinct_days
from tillhouse.streaming.batches import read_parquet_stream
from tillhouse.streaming.jobs import StreamJobs
from tillhouse.streaming.landing import LandingZone, ingest_new_files
from tillhouse.streaming.replay import replay, replay_as_files
from tillhouse.streaming.tables import BatchLog
from tillhouse.streaming.uploads import stage_uploads

DEFAULT_WAVES = 2


def land_new_files(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Land the first delivery of every shop file and return line and character counts per file."""
    scratch_dir = create_scratch_dir(spark, "stream")
    landing_zone = LandingZone(spark, f"{scratch_dir}/landed")
    for _ in replay(Snapshot(spark, folder), [SHOP_LINES], scratch_dir, waves):
        landing_zone.catch_up(
            read_parquet_stream(
                spark, f"{scratch_dir}/{SHOP_LINES}", LINE_COLUMNS, batch_bytes=None
            )
        )
    return landing_zone.files()


def ingest_order_files(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Archive each day's raw order CSV as Parquet exactly once and return the archived rows."""
    increments_df = Snapshot(spark, folder).increments(ORDERS)
    scratch_dir = create_scratch_dir(spark, "stream")
    inbox = Landing(spark, create_scratch_dir(spark, "inbox"))
    archive = BatchLog(spark, f"{scratch_dir}/archive", ORDERS.delivered_columns)
    days = sorted(collect_distinct_days(increments_df, "business_date"))
    batches = (
        increments_df.filter(col("business_date") == day).drop("business_date")
        for day in date_literals(days)
    )
    write_tasks = [
        partial(inbox.land, df, inbox.increment_path(ORDERS, day))
        for day, df in zip(days, batches)
    ]
    for wave in range(waves):
        run_concurrently(spark, write_tasks[wave::waves])
        ingest_new_files(
            inbox.folder, archive, f"{scratch_dir}/checkpoint", null_tokens=()
        )
    return archive.read().drop("batch_id")


def stream_uploaded_orders(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Stage order uploads as they arrive, deduplicated by key across all accepted files, and return the staged rows."""
    warehouse = Warehouse.temporary(spark)
    scratch_dir = create_scratch_dir(spark, "stream")
    for _ in replay_as_files(
        Snapshot(spark, folder).table(UPLOAD_LINES), f"{scratch_dir}/inbox", waves
    ):
        stage_uploads(
            warehouse,
            f"{scratch_dir}/inbox",
            f"{scratch_dir}/state",
            files_per_batch=None,
        )
    return warehouse.table(UPLOADED_ORDERS).read("delivery_id", *ORDERS.columns)


def stream_stage_orders(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Stage incoming order increments, deduplicated by business key, and return the rows with their file date."""
    staged_df = _run_replay(
        Snapshot(spark, folder), StreamJobs.stage_orders, [ORDERS.increment_name], waves
    )
    return staged_df.select(*ORDERS.columns, col("loaded_on").alias("business_date"))


def stream_dim_customer(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Insert customers into the dimension on their first order and return the new rows with that order's ID."""
    return _run_replay(
        Snapshot(spark, folder),
        StreamJobs.add_customers,
        [ORDERS.name],
        waves,
        stored=[CUSTOMERS],
    )


def stream_late_orders(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Stage on-time orders and return the side table of orders that are undated or more than a day late."""
    late_df = _run_replay(
        Snapshot(spark, folder), StreamJobs.late_orders, [ORDERS.increment_name], waves
    )
    return late_df.select(
        col("loaded_on").alias("business_date"),
        "uniq_id",
        "date_time",
        "horizon",
        "reason",
    )


def stream_daily_sales(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Incrementally aggregate sales by day and city as orders arrive."""
    return _run_replay(
        Snapshot(spark, folder),
        StreamJobs.daily_sales,
        [ORDERS.name],
        waves,
        stored=[CALENDAR],
    )


def stream_item_retention(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Incrementally track new, returning and refunding customers per item as orders arrive."""
    return _run_replay(
        Snapshot(spark, folder), StreamJobs.item_retention, [ORDERS.name], waves
    )


def stream_quality_monitor(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Run the null-customer check on each hour of incoming site activity."""
    return _run_replay(
        Snapshot(spark, folder), StreamJobs.quality_monitor, [ACTIVITY.name], waves
    )


def stream_sessions(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Sessionize site activity by customer, merging sessions as new events arrive."""
    return _run_replay(
        Snapshot(spark, folder), StreamJobs.sessions, [ACTIVITY.name], waves
    )


def stream_abandoned_carts(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Combine the activity and order streams to find cart events with no purchase within an hour."""
    return _run_replay(
        Snapshot(spark, folder),
        StreamJobs.abandoned_carts,
        [ACTIVITY.name, ORDERS.name],
        waves,
    )


def _run_replay(
    snapshot: Snapshot,
    job: Callable[[StreamJobs], DataFrame],
    tables: Sequence[str],
    waves: int,
    stored: Sequence[TableSpec] = (),
) -> DataFrame:
    """Restore the ``stored`` tables, run ``job`` after each wave of ``tables``, and return its final output."""
    scratch_dir = create_scratch_dir(snapshot.spark, "stream")
    jobs = StreamJobs(
        snapshot.restore(tables=stored),
        f"{scratch_dir}/inboxes",
        f"{scratch_dir}/state",
        batch_bytes=None,
    )
    return [job(jobs) for _ in replay(snapshot, tables, jobs.inboxes, waves)][-1]
