"""Full load of the four feeds into staging, with optional data quality checks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import run_timestamp
from tillhouse.operators.joins import union_by_name
from tillhouse.quality import checks
from tillhouse.quality.audit import failed_checks, log_checks
from tillhouse.schemas import DAILY_FEEDS, FEEDS, LOGS, Feed
from tillhouse.session import run_concurrently, create_single_row_df
from tillhouse.sources.feeds import Landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.cleaning import clean_with_duplicate_counts

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoad:
    """Row counts for a load into one staging table."""

    table_name: str
    rows_read: int
    rows_written: int

    def __str__(self) -> str:
        return f"{self.table_name}: {self.rows_read} rows read, {self.rows_written} written"


@dataclass(frozen=True)
class CheckedLoad:
    """Load metrics, check results, and a (table name, check name) pair for each failed check."""

    loads: list[FeedLoad]
    results: DataFrame
    failures: list[tuple[str, str]]

    @property
    def failed(self) -> bool:
        return bool(self.failures)


def run_initial_load(
    warehouse: Warehouse,
    landing: Landing,
    feeds: Sequence[Feed] = FEEDS,
    day: date | None = None,
) -> list[FeedLoad]:
    """Append each feed's full export to its staging table, using the export dated ``day`` if given.

    All files are resolved first, so a missing feed fails the load before anything is written.
    """
    spark = warehouse.spark
    exports = run_concurrently(
        spark, (partial(landing.read_export, feed, day) for feed in feeds)
    )
    loads = run_concurrently(
        spark,
        (partial(_stage_feed, warehouse, feed, df) for feed, df in zip(feeds, exports)),
    )
    for load in loads:
        logger.info("%s", load)
    return loads


def run_checked_load(
    warehouse: Warehouse,
    landing: Landing,
    run_date: date,
    expected_customers: int = checks.EXPECTED_CUSTOMERS,
    tolerance: Decimal = checks.TOLERANCE,
) -> CheckedLoad:
    """Load the available exports for ``run_date``, validate the staged logs and write all results to the audit table.

    A failed check marks the run as failed but does not roll back the loaded rows.
    """
    available_feeds = [
        feed for feed in FEEDS if landing.arrived(landing.export_path(feed, run_date))
    ]
    loads = run_initial_load(warehouse, landing, available_feeds, run_date)

    check_dfs = [
        checks.run_checks(
            create_single_row_df(warehouse.spark),
            feed.name,
            [checks.file_arrival_check(feed in available_feeds)],
        )
        for feed in DAILY_FEEDS
    ]
    for log in LOGS:
        customer_count_check = checks.distinct_count(
            log.name, expected=expected_customers, tolerance=tolerance
        )
        staged_df = warehouse.table(log.staging).read()
        check_dfs.append(
            checks.run_checks(
                staged_df,
                log.name,
                [checks.not_null_check(log.name), customer_count_check],
            )
        )
    results = log_checks(warehouse, union_by_name(check_dfs), run_timestamp(run_date))

    failures = sorted(
        (row.table_name, row.dq_check_name) for row in failed_checks(results).collect()
    )
    if failures:
        logger.warning("The load of %s failed these checks: %s", run_date, failures)
    return CheckedLoad(loads, results, failures)


def _stage_feed(warehouse: Warehouse, feed: Feed, rows: DataFrame) -> FeedLoad:
    rows_written, rows_read = warehouse.table(feed.staging).append_summaries(
        clean_with_duplicate_counts(feed, rows, "copies"), "copies"
    )
    return FeedLoad(feed.name, rows_read, rows_written)
