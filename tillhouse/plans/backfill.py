"""Backfill a date range in one job, with the same result as running the daily job in date order.

Staging is scanned a fixed number of times, regardless of the number of days. Whether a batch is skipped depends on
rows that later days remove, so the load plan is written to a journal before any table changes. A restart replays the
journalled plan instead of replanning against partially updated tables.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import days_between
from tillhouse.mart.dimensions import extend_dimension_by_day, extract_dimension_values
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.daily import RunReport, read_batches, rebuild_facts
from tillhouse.schemas import DAILY_FEEDS, ORDERS, STAGING, Feed, TableSpec
from tillhouse.session import (
    run_concurrently,
    run_concurrently_by_name,
    create_report_df,
)
from tillhouse.sources import storage
from tillhouse.sources.feeds import Landing
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.staging.increments import (
    DAY_LOAD_COLUMNS,
    DayLoadResult,
    apply_days,
    get_loaded_days,
    plan_days,
)

JOURNAL = TableSpec(
    STAGING,
    "backfill_runs",
    {
        "run_id": "string",
        "attempt": "bigint",
        "files": "string",
        "finished": "boolean",
        **DAY_LOAD_COLUMNS,
    },
)


class _Attempt(NamedTuple):
    """One attempt of a backfill run. ``files`` records the increment sizes at planning time."""

    run_id: str
    attempt: int
    files: str


def run_backfill(
    warehouse: Warehouse,
    landing: Landing,
    first: date,
    last: date,
    run_id: str | None = None,
) -> RunReport:
    """Load the increments from ``first`` to ``last`` and rebuild the fact tables for the last day.

    An absent or empty increment is reported as missing, and later days still run. A run is identified by ``run_id``,
    which defaults to its date range. A rerun resumes any unfinished attempt, then reloads the range if an increment
    has since arrived or changed size; otherwise it is a no-op. To force a reload, use a different ``run_id``.
    """
    days = days_between(first, last)
    run_id = run_id or f"{first}..{last}"
    latest_attempt, loads, finished = _load_latest_attempt(
        warehouse.table(JOURNAL), run_id
    )
    if loads and {load.business_date for load in loads} != set(days):
        raise ValueError(f"The run {run_id} was started for another range of days")
    report = (
        RunReport(loads, {})
        if finished
        else _execute_plan(warehouse, landing, days, latest_attempt, loads)
    )
    paths = (landing.increment_path(feed, day) for day in days for feed in DAILY_FEEDS)
    file_sizes = ",".join(
        str(storage.get_total_bytes(warehouse.spark, path)) for path in paths
    )
    if file_sizes == latest_attempt.files:
        return report
    return _execute_plan(
        warehouse,
        landing,
        days,
        _Attempt(run_id, latest_attempt.attempt + 1, file_sizes),
        [],
    )


def _execute_plan(
    warehouse: Warehouse,
    landing: Landing,
    days: list[date],
    attempt: _Attempt,
    loads: list[DayLoadResult],
) -> RunReport:
    """Execute the journalled plan in ``loads``. If it is empty, create and journal a new plan first."""
    spark = warehouse.spark
    journal = warehouse.table(JOURNAL)
    first = days[0]
    last = days[-1]
    tables = {feed: warehouse.table(feed.staging) for feed in DAILY_FEEDS}
    batches = run_concurrently_by_name(
        spark,
        {
            feed: partial(_read_batches, landing, feed, table, days, loads)
            for feed, table in tables.items()
        },
    )
    if not loads:
        planning_tasks = (
            partial(plan_days, tables[feed], batches[feed], days, empty_clears=False)
            for feed in tables
        )
        loads = sorted(
            load for plan in run_concurrently(spark, planning_tasks) for load in plan
        )
        _record(journal, attempt, loads, finished=False)
    plan = {
        feed: [load for load in loads if load.table_name == feed.name]
        for feed in tables
    }

    # Update the dimensions first: they need the staged rows that later days are about to remove.
    dim_values = extract_dimension_values(
        _get_first_seen_orders(
            tables[ORDERS], batches[ORDERS], get_loaded_days(plan[ORDERS]), first
        )
    )
    mart_rows = run_concurrently_by_name(
        spark,
        {
            dim.spec.name: partial(
                extend_dimension_by_day, warehouse, dim, dim_values[dim]
            )
            for dim in dim_values
        },
    )
    run_concurrently(
        spark,
        (
            partial(apply_days, tables[feed], batches[feed], plan[feed])
            for feed in tables
        ),
    )
    mart_rows |= rebuild_facts(warehouse, last)
    _record(journal, attempt, loads, finished=True)
    return RunReport(loads, mart_rows)


def _read_batches(
    landing: Landing,
    feed: Feed,
    table: Table,
    days: list[date],
    planned: list[DayLoadResult],
) -> DataFrame:
    """Read the available batches. A restart reads exactly those its plan loads, and fails if any is missing."""
    if planned:
        days_to_read = get_loaded_days(
            [load for load in planned if load.table_name == feed.name]
        )
    else:
        days_to_read = [
            day for day in days if landing.arrived(landing.increment_path(feed, day))
        ]
    return (
        read_batches(landing, feed, days_to_read)
        if days_to_read
        else table.read().filter(lit(False))
    )


def _get_first_seen_orders(
    staging: Table, batches: DataFrame, loaded: list[date], first: date
) -> DataFrame:
    """Return every order that a daily dimension load would read, with its first-seen date in ``added_on``."""
    staged = (
        staging.read()
        .filter(~staging.in_days({first} & set(loaded)))
        .withColumn("added_on", lit(first))
    )
    incoming = batches.filter(col("loaded_on").isin(loaded)).withColumn(
        "added_on", col("loaded_on")
    )
    return union_by_name([staged, incoming])


def _load_latest_attempt(
    journal: Table, run_id: str
) -> tuple[_Attempt, list[DayLoadResult], bool]:
    """Return the run's latest attempt, its load plan, and whether it has finished.

    The journal has one entry per table, day and attempt state. A run with no entries counts as finished.
    """
    entries = journal.read().filter(col("run_id") == run_id).collect()
    latest_attempt = max(
        (_Attempt(run_id, entry.attempt, entry.files) for entry in entries),
        default=_Attempt(run_id, 0, ""),
    )
    entries = [entry for entry in entries if entry.attempt == latest_attempt.attempt]
    loads = {
        DayLoadResult(*(entry[name] for name in DAY_LOAD_COLUMNS)) for entry in entries
    }
    return (
        latest_attempt,
        sorted(loads),
        not entries or any(entry.finished for entry in entries),
    )


def _record(
    journal: Table, attempt: _Attempt, loads: list[DayLoadResult], finished: bool
) -> None:
    """Append the run's state to the journal as a single file, so that the write is atomic."""
    state_cols = {
        name: lit(value)
        for name, value in {**attempt._asdict(), "finished": finished}.items()
    }
    journal.append(
        create_report_df(journal.spark, loads, DAY_LOAD_COLUMNS)
        .withColumns(state_cols)
        .coalesce(1)
    )
