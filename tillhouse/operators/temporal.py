"""Temporal joins and aggregations: as-of joins, range joins and sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lead,
    sequence,
    struct,
)

from tillhouse.functions.dates import minutes, time_bucket
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.skew import latest, row_hash, with_running_aggregates_per_key
from tillhouse.scratch import materialize

MAX_BROADCAST_ENTRIES = 500_000
MAX_ENTRIES_PER_KEY = 256


def asof_join(
    events: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Give each event the other columns of its key's latest entry at or before it, or nulls.

    Among entries at one time, the greatest in ``tiebreak`` wins. Null keys and times match nothing. Both sides are
    merged into one timeline and the latest entry is carried forward, so no event is ever paired with several.
    """
    value_cols = [name for name in entries.columns if name not in (*keys, ts_col)]
    entry_rows = entries.dropna(subset=[*keys, ts_col]).select(
        *keys, ts_col, *tiebreak, struct(*value_cols).alias("_entry")
    )
    # The hash lets events with the same key and timestamp fall into different range partitions.
    event_rows = events.select(
        *keys, ts_col, row_hash(events).alias("_spread"), struct("*").alias("_event")
    )
    is_event = isnotnull("_spread")
    order = [ts_col, is_event, *tiebreak, "_spread"]
    filled = with_running_aggregates_per_key(
        union_by_name([entry_rows, event_rows]),
        keys,
        order,
        _match=latest(col("_entry")),
    )
    return filled.filter(is_event).select("_event.*", "_match.*")


def asof_lookup(
    events: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    max_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """As-of join to a usually small lookup table with one entry per key and timestamp, such as a price list.

    The entries are counted first. If the total and per-key counts are within the limits, their validity intervals are
    broadcast and the events are not shuffled. Otherwise this falls back to ``asof_join``.
    """
    entries = materialize(entries.dropna(subset=[*keys, ts_col]))
    entry_count, max_per_key = (
        entries.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if entry_count and (entry_count > max_entries or max_per_key > MAX_ENTRIES_PER_KEY):
        return asof_join(events, entries, keys, ts_col)

    value_cols = [name for name in entries.columns if name not in (*keys, ts_col)]
    intervals = entries.select(
        *(col(key).alias(f"_{key}") for key in keys),
        col(ts_col).alias("_from"),
        lead(ts_col).over(Window.partitionBy(*keys).orderBy(ts_col)).alias("_until"),
        *value_cols,
    )
    keys_match = [col(key) == col(f"_{key}") for key in keys]
    in_interval = (col(ts_col) >= col("_from")) & (
        col("_until").isNull() | (col(ts_col) < col("_until"))
    )
    return events.join(broadcast(intervals), [*keys_match, in_interval], "left").select(
        *events.columns, *value_cols
    )


def aggregate_within_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[Column, Column],
    ts_col: str,
    slot_minutes: int,
    **aggregates: Column,
) -> DataFrame:
    """For each distinct interval, aggregate the points with the same key that fall within its inclusive bounds.

    Each interval is exploded into the time buckets it covers, which turns the range join into an equi-join on key
    and bucket. Hot keys are split by time, and each point is only compared with intervals that overlap its bucket.
    """
    start, end = bounds
    first_bucket = time_bucket(start, slot_minutes)
    buckets = sequence(
        first_bucket, greatest(first_bucket, time_bucket(end, slot_minutes))
    )
    bucketed_points = points.withColumn(
        "_point_slot", time_bucket(ts_col, slot_minutes)
    )
    bucketed_points = bucketed_points.withColumnsRenamed(
        {key: f"_{key}" for key in keys}
    )

    keys_match = [col(key) == col(f"_{key}") for key in keys]
    condition = [
        *keys_match,
        col("_slot") == col("_point_slot"),
        col(ts_col).between(start, end),
    ]
    joined = intervals.withColumn("_slot", explode_outer(buckets)).join(
        bucketed_points, condition, "left"
    )
    return joined.groupBy(*intervals.columns).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )


def get_slot_endpoints(
    points: DataFrame, keys: Sequence[str], ts_col: str, slot_minutes: int
) -> DataFrame:
    """Return the first and last point per key and time bucket.

    If an interval as long as a bucket contains any point, it contains one of these. Checking for a follow-up point
    within such an interval therefore needs at most four candidates, even for a hot key.
    """
    endpoints = array_distinct(array(F.min(ts_col), F.max(ts_col)))
    return (
        points.groupBy(*keys, time_bucket(ts_col, slot_minutes))
        .agg(endpoints.alias(ts_col))
        .select(*keys, explode(ts_col).alias(ts_col))
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_minutes: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_minutes`` apart, summing ``sum_cols``.

    Intervals that start in the same ``gap_minutes`` bucket always merge, so they are pre-aggregated map-side. The
    window then processes at most one row per key and bucket, so its size is bounded by the time range, even for hot keys.
    """
    merge_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = intervals.groupBy(
        *keys, time_bucket(start_col, gap_minutes).alias("_slot")
    ).agg(*merge_aggs)

    window = Window.partitionBy(*keys).orderBy("_slot")
    merge_cutoff = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + minutes(gap_minutes)
    return (
        buckets.withColumn("_opens", col(start_col) > merge_cutoff)
        .withColumn(
            "_run",
            count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_run")
        .agg(*merge_aggs)
        .drop("_run")
    )
