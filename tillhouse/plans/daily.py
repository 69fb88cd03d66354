"""The daily job: stage three increments, extend the dimensions and rebuild both fact tables.

The staging and mart steps are idempotent and share only the stored tables, so a run that fails at any point can be
recovered by rerunning it. All staged orders are scanned three times: for key conflicts, for the dimensions and for
retention.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.mart.dimensions import extend_dimension, extract_dimension_values
from tillhouse.mart.retention import (
    build_customer_retention,
    prefilter_pair_orders,
    store_retention,
)
from tillhouse.mart.sales import build_daily_sales_fact
from tillhouse.schemas import CALENDAR, DAILY_FEEDS, ORDERS, RETENTION, SALES, Feed
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently, run_concurrently_by_name
from tillhouse.sources.feeds import Landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.cleaning import clean_batches
from tillhouse.staging.increments import DayLoadResult, replace_day


@dataclass(frozen=True)
class RunReport:
    """The staging load result of each batch and the number of rows written to each mart table."""

    loads: list[DayLoadResult]
    mart_rows: dict[str, int]


def run_daily(warehouse: Warehouse, landing: Landing, day: date) -> RunReport:
    """Stage one business day's increments and refresh the mart."""
    return RunReport(stage_day(warehouse, landing, day), refresh_mart(warehouse, day))


def stage_day(warehouse: Warehouse, landing: Landing, day: date) -> list[DayLoadResult]:
    """Replace the day's data in the three staging tables.

    All increments are materialized first, so a missing or malformed one fails the run before any write.
    """
    spark = warehouse.spark
    batches = run_concurrently_by_name(
        spark,
        {feed: partial(read_batches, landing, feed, [day]) for feed in DAILY_FEEDS},
    )
    tasks = (
        partial(replace_day, warehouse.table(feed.staging), batch, day)
        for feed, batch in batches.items()
    )
    return run_concurrently(spark, tasks)


def read_batches(landing: Landing, feed: Feed, days: Sequence[date]) -> DataFrame:
    """Read, clean and materialize the feed's increments for the given days."""
    return materialize(clean_batches(feed, landing.read_increments(feed, days)))


def refresh_mart(warehouse: Warehouse, day: date) -> dict[str, int]:
    """Extend the dimensions from all staged orders, then rebuild the facts. Return written row counts per table."""
    tasks = [
        partial(_extend_dimensions, warehouse, day),
        partial(_build_retention_from_staging, warehouse, day),
    ]
    dim_row_counts, retention = run_concurrently(warehouse.spark, tasks)
    return dim_row_counts | _write_facts(warehouse, day, retention)


def rebuild_facts(warehouse: Warehouse, day: date) -> dict[str, int]:
    """Overwrite the sales and retention facts with the day's results. Return written row counts per table."""
    return _write_facts(warehouse, day, _build_retention_from_staging(warehouse, day))


def _extend_dimensions(warehouse: Warehouse, day: date) -> dict[str, int]:
    dim_values = extract_dimension_values(
        warehouse.table(ORDERS.staging).read().withColumn("added_on", lit(day))
    )
    tasks = {
        dim.spec.name: partial(extend_dimension, warehouse, dim, dim_values[dim], day)
        for dim in dim_values
    }
    return run_concurrently_by_name(warehouse.spark, tasks)


def _build_retention_from_staging(warehouse: Warehouse, day: date) -> DataFrame:
    staging = warehouse.table(ORDERS.staging)
    return materialize(
        build_customer_retention(
            prefilter_pair_orders(staging.read(), staging.read_days([day])), day
        )
    )


def _write_facts(
    warehouse: Warehouse, day: date, retention: DataFrame
) -> dict[str, int]:
    sales = build_daily_sales_fact(
        warehouse.table(ORDERS.staging).read_days([day]),
        warehouse.table(CALENDAR).read(),
        day,
    )
    tasks = {
        SALES.name: partial(warehouse.table(SALES).overwrite, sales),
        RETENTION.name: partial(store_retention, warehouse, retention),
    }
    return run_concurrently_by_name(warehouse.spark, tasks)
