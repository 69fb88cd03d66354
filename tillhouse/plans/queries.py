"""End-to-end jobs replayed from a snapshot folder. Feeds are landed as CSV and go through the regular load path."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillhouse.functions.dates import days_between, run_timestamp
from tillhouse.mart.sales import build_sales_fact
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.backfill import run_backfill
from tillhouse.plans.daily import run_daily, stage_day
from tillhouse.plans.erasure import erase_inactive
from tillhouse.plans.full_load import run_checked_load, run_initial_load
from tillhouse.plans.shops import run_shop_files
from tillhouse.quality.checks import EXPECTED_CUSTOMERS, TOLERANCE
from tillhouse.schemas import (
    AMOUNT_TYPE,
    AUDIT,
    CALENDAR,
    CITIES,
    CUSTOMERS,
    DAILY_FEEDS,
    DIMENSIONS,
    FEEDS,
    ITEMS,
    LOGS,
    ORDERS,
    RETENTION,
    SALES,
    TOTAL_TYPE,
    TableSpec,
)
from tillhouse.scratch import create_scratch_dir
from tillhouse.session import run_concurrently, create_report_df
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Landing
from tillhouse.sources.shop_files import QUARANTINE
from tillhouse.sources.snapshot import (
    FIRST_INCREMENT_DAY,
    LAST_FULL_INCREMENT_DAY,
    Snapshot,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.cleaning import clean_delivery
from tillhouse.staging.increments import DAY_LOAD_COLUMNS
from tillhouse.streaming.landing import LandingZone


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four full feeds into empty staging and return rows read, rows written and total amount per table."""
    snapshot = Snapshot(spark, folder)
    landing = _create_landing(spark)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        (
            partial(landing.land, snapshot.export(feed), landing.export_path(feed))
            for feed in FEEDS
        ),
    )
    loads = run_initial_load(warehouse, landing)
    counts = create_report_df(
        spark,
        loads,
        {"table_name": "string", "rows_read": "bigint", "rows_written": "bigint"},
    )
    return counts.join(
        _summarize_tables(warehouse, (feed.staging for feed in FEEDS)).drop(
            "row_count"
        ),
        "table_name",
    )


def checked_load(
    spark: SparkSession,
    folder: str,
    run_date: date = FIRST_INCREMENT_DAY,
    expected_customers: int = EXPECTED_CUSTOMERS,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Load the full feeds, run the seven quality checks and return the logged results."""
    snapshot = Snapshot(spark, folder)
    landing = _create_landing(spark)
    exports = {
        landing.export_path(feed, run_date): snapshot.export(feed) for feed in FEEDS
    }
    run_concurrently(
        spark,
        (
            partial(landing.land, df, path)
            for path, df in exports.items()
            if not df.isEmpty()
        ),
    )
    run = run_checked_load(
        Warehouse.temporary(spark), landing, run_date, expected_customers, tolerance
    )
    checked_at = run_timestamp(run_date).alias("datetime")
    return run.results.select(
        "table_name", "dq_check_name", checked_at, "observed", "dq_check_result"
    )


def daily_increment(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Run the daily job for one business date and return the stored retention fact table."""
    warehouse, landing = _prepare_incremental_run(Snapshot(spark, folder), [day])
    run_daily(warehouse, landing, day)
    return warehouse.table(RETENTION).read()


def daily_increment_restart(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Simulate a failure after staging, restart the daily job, rerun it and return row counts per table."""
    warehouse, landing = _prepare_incremental_run(Snapshot(spark, folder), [day])
    stage_day(warehouse, landing, day)
    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    run_daily(reopened_warehouse, landing, day)
    run_daily(reopened_warehouse, landing, day)
    tables = [*(feed.staging for feed in DAILY_FEEDS), CITIES, ITEMS, CUSTOMERS, SALES]
    return _summarize_tables(reopened_warehouse, tables).drop("amount_total")


def backfill_week(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_INCREMENT_DAY,
    end_date: date = LAST_FULL_INCREMENT_DAY,
) -> DataFrame:
    """Backfill a date range in one job and return load metrics per day and log table."""
    warehouse, landing = _prepare_incremental_run(
        Snapshot(spark, folder), days_between(start_date, end_date)
    )
    loads = create_report_df(
        spark,
        run_backfill(warehouse, landing, start_date, end_date).loads,
        DAY_LOAD_COLUMNS,
    )
    return loads.filter(col("table_name").isin([log.name for log in LOGS]))


def backfill_new_customers(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_INCREMENT_DAY,
    end_date: date = LAST_FULL_INCREMENT_DAY,
) -> DataFrame:
    """Backfill a date range and return the new customer dimension rows with the date each was added."""
    warehouse, landing = _prepare_incremental_run(
        Snapshot(spark, folder), days_between(start_date, end_date)
    )
    run_backfill(warehouse, landing, start_date, end_date)
    return warehouse.table(CUSTOMERS).read().filter(isnotnull("added_on"))


def shop_files_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw shop files through to the fact tables and return each table's row count and total amount."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(tables=DIMENSIONS)
    run_shop_files(
        warehouse,
        LandingZone(spark, create_scratch_dir(spark, "landed")),
        snapshot.shop_lines(),
    )
    return _summarize_tables(
        warehouse,
        [
            QUARANTINE,
            AUDIT,
            *(feed.staging for feed in FEEDS),
            *DIMENSIONS,
            SALES,
            RETENTION,
        ],
    )


def erase_inactive_customers(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Erase customers inactive since the cutoff from four tables and return affected row counts per table and ID."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(LOGS, [CUSTOMERS])
    sales_df = build_sales_fact(
        warehouse.table(ORDERS.staging).read(), snapshot.table(CALENDAR.name)
    )
    warehouse.table(SALES).append(sales_df.select(*SALES.columns))
    return erase_inactive(warehouse, cutoff)


def _create_landing(spark: SparkSession) -> Landing:
    """Create a landing folder for feeds written by ``write_feed``, which use no null tokens."""
    return Landing(spark, create_scratch_dir(spark, "landing"), null_tokens=())


def _prepare_incremental_run(
    snapshot: Snapshot, days: list[date]
) -> tuple[Warehouse, Landing]:
    """Restore the warehouse to its state after the full load and land the increments for ``days``."""
    landing = _create_landing(snapshot.spark)
    landing_tasks = [
        partial(
            landing.land,
            snapshot.increment(feed, day),
            landing.increment_path(feed, day),
        )
        for feed in DAILY_FEEDS
        for day in days
    ]
    warehouse, *_ = run_concurrently(
        snapshot.spark,
        [partial(snapshot.restore, DAILY_FEEDS, DIMENSIONS), *landing_tasks],
    )
    return warehouse, landing


def _summarize_tables(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return each table's ``row_count``, and its ``amount_total`` if it has exactly one amount column."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        amount_cols = [
            name for name, dtype in spec.columns.items() if dtype == AMOUNT_TYPE
        ]
        amount_total = F.sum(amount_cols[0]) if len(amount_cols) == 1 else lit(None)
        df = warehouse.table(spec).read()
        return df.agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            amount_total.cast(TOTAL_TYPE).alias("amount_total"),
        )

    return union_by_name(map(summarize_table, specs))
