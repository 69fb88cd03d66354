"""Load daily increments idempotently by overwriting each batch's date partition.

Loading day D deletes the staged rows dated D and inserts the whole batch, including rows with other dates. A batch
is skipped entirely if it shares a business key with a staged row not dated D. Any number of days can be loaded in two
steps, with the same result as one run per day in date order: ``plan_days`` determines the outcomes without writing,
and ``apply_days`` writes each retained row once.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tillhouse.operators.joins import flag_shared_keys, null_safe_join, union_by_name
from tillhouse.scratch import materialize_as_table
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Table, collect_distinct_days

logger = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
MISSING = "missing"

DAY_LOAD_COLUMNS = {
    "table_name": "string",
    "business_date": "date",
    "outcome": "string",
    "batch_rows": "bigint",
    "rows_removed": "bigint",
    "staged_rows": "bigint",
}

# Composite key for matching a staged row to a batch row, even when the business key is null.
_IDENTITY_COLUMNS = ("uniq_id", "loaded_on", "business_date")


@dataclass(frozen=True, order=True)
class DayLoadResult:
    """The result of loading one daily batch into a staging table. ``staged_rows`` is the row count after the load."""

    table_name: str
    business_date: date
    outcome: str
    batch_rows: int
    rows_removed: int
    staged_rows: int

    def __str__(self) -> str:
        counts = f"{self.batch_rows} rows in the batch, {self.rows_removed} removed, {self.staged_rows} now staged"
        return f"{self.table_name} {self.business_date} {self.outcome}: {counts}"


class _BatchPartition(NamedTuple):
    """The batch date and business date of a group of rows that are inserted and deleted together.

    ``batch`` is ``None`` for rows that are already staged, and ``dated`` is ``None`` for rows dated outside the run.
    """

    batch: date | None
    dated: date | None


def replace_day(table: Table, batch: DataFrame, day: date) -> DayLoadResult:
    """Load one cleaned batch. Callers should materialize it so that it is read once, in full, before any write."""
    loads = plan_days(table, batch, [day])
    apply_days(table, batch, loads)
    return loads[0]


def plan_days(
    table: Table, batches: DataFrame, days: Sequence[date], empty_clears: bool = True
) -> list[DayLoadResult]:
    """Determine the outcome of each daily batch, identified by ``loaded_on``, without writing.

    An empty batch clears its day's partition. If ``empty_clears`` is false, the day is instead reported as missing and
    left unchanged. Spark aggregates the data into row counts and key conflicts per batch partition. The size of these
    results depends only on the number of days, so the driver can plan each day in order without another scan.
    """
    combined_df = union_by_name(
        [table.read(), batches.withColumn("batch", col("loaded_on"))]
    )
    combined_df = combined_df.withColumn(
        "dated", when(table.in_days(days), col("business_date"))
    )
    counts_df, conflicts, staged_null_key_days = (
        combined_df.groupBy("batch", "dated").count(),
        {},
        set(),
    )
    if "uniq_id" in table.spec.columns:
        # Get counts and conflicts in one scan: group by batch partition, and by key only if a batch may contain it.
        candidate_key = when(col("suspect"), col("uniq_id")).alias("uniq_id")
        flagged_df = flag_shared_keys(combined_df, batches, ["uniq_id"], "suspect")
        counts_df = materialize_as_table(
            flagged_df.groupBy("batch", "dated", candidate_key).count()
        )
        scans = [
            partial(_find_key_conflicts, batches, counts_df),
            partial(_find_staged_null_key_days, table, batches, days),
        ]
        conflicts, staged_null_key_days = run_concurrently(table.spark, scans)

    row_counts = _count_batch_partition_rows(counts_df)
    staged_counts = {
        partition: count
        for partition, count in row_counts.items()
        if partition.batch is None
    }
    loads = []
    for day in sorted(days):
        batch_counts = {
            partition: count
            for partition, count in row_counts.items()
            if partition.batch == day
        }
        rows_removed = 0
        if not batch_counts and not empty_clears:
            outcome = MISSING
        elif any(
            partition in staged_counts and partition.dated != day
            for partition in conflicts.get(day, ())
        ):
            outcome = SKIPPED
        else:
            outcome = LOADED
            rows_removed = sum(
                staged_counts.pop(partition)
                for partition in list(staged_counts)
                if partition.dated == day
            )
            staged_counts |= batch_counts
            if day in staged_null_key_days:
                staged_counts[_BatchPartition(day, None)] -= 1
        loads.append(
            DayLoadResult(
                table.spec.name,
                day,
                outcome,
                sum(batch_counts.values()),
                rows_removed,
                sum(staged_counts.values()),
            )
        )
    return loads


def apply_days(
    table: Table, batches: DataFrame, loads: Sequence[DayLoadResult]
) -> None:
    """Apply a load plan idempotently. It is safe to rerun after success or an interruption at any point."""
    for load in loads:
        logger.log(
            logging.INFO if load.outcome == LOADED else logging.WARNING, "%s", load
        )
    days = get_loaded_days(loads)
    if not days:
        return
    in_loaded_batches = col("loaded_on").isin(*days)
    incoming_df = batches.filter(in_loaded_batches)
    in_replaced_days = table.in_days(days)
    # Exclude rows dated after their batch, since the later load of their own day would delete them.
    table.replace_days(
        incoming_df.filter(
            in_replaced_days & (col("business_date") <= col("loaded_on"))
        ),
        days,
    )
    other_days_df = incoming_df.filter(~in_replaced_days)
    if other_days := collect_distinct_days(other_days_df, "business_date"):
        table.append_missing(
            other_days_df,
            _IDENTITY_COLUMNS,
            among=table.in_days(other_days) & in_loaded_batches,
        )


def get_loaded_days(loads: Sequence[DayLoadResult]) -> list[date]:
    return [load.business_date for load in loads if load.outcome == LOADED]


def _count_batch_partition_rows(counts_df: DataFrame) -> dict[_BatchPartition, int]:
    return {
        _BatchPartition(batch_date, business_date): count
        for batch_date, business_date, count in counts_df.groupBy("batch", "dated")
        .sum("count")
        .collect()
    }


def _find_key_conflicts(
    batches: DataFrame, rows: DataFrame
) -> dict[date, set[_BatchPartition]]:
    """Map each day to the earlier batch partitions that share a key with its batch. Keys are unique within a batch."""
    matched_df = rows.join(
        batches.select("uniq_id", col("loaded_on").alias("day")), "uniq_id"
    )
    earlier_df = matched_df.filter(isnull("batch") | (col("batch") < col("day")))
    conflicts = defaultdict(set)
    for day, batch_date, business_date in (
        earlier_df.select("day", "batch", "dated").distinct().collect()
    ):
        conflicts[day].add(_BatchPartition(batch_date, business_date))
    return conflicts


def _find_staged_null_key_days(
    table: Table, batches: DataFrame, days: Sequence[date]
) -> set[date]:
    """Return the batch dates whose single null-key row is already staged outside ``days`` and is not reinserted."""
    null_key_df = batches.filter(isnull("uniq_id") & ~table.in_days(days))
    other_days = collect_distinct_days(null_key_df, "business_date")
    if not other_days:
        return set()
    existing_df = table.read_days(other_days).filter(isnull("uniq_id"))
    return collect_distinct_days(
        null_safe_join(null_key_df, existing_df, _IDENTITY_COLUMNS, "left_semi"),
        "loaded_on",
    )
