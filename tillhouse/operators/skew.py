"""Skew-resistant window and join operators that spread hot keys across tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import flag_shared_keys, null_safe_join
from tillhouse.scratch import materialize, materialize_as_table, materialize_with_metric

HOT_GROUP_ROWS = 20_000
MAX_BROADCAST_GROUPS = 2_000
MAX_SALTS = 4_096
SAMPLES_PER_HOT_GROUP = 200


def row_hash(df: DataFrame) -> Column:
    """Hash all non-map columns for use as a salt. Unlike a random salt, it is deterministic across task retries."""
    return F.hash(*(name for name, dtype in df.dtypes if "map<" not in dtype))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    hot_rows: int = HOT_GROUP_ROWS,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to every row, like ``agg(...) OVER (PARTITION BY keys)``.

    Groups are aggregated map-side. The aggregates of the largest groups, at most ``MAX_BROADCAST_GROUPS``, are
    broadcast, and the rows of those groups are salted. All other rows get their aggregates from a regular join.
    ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    agg_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    group_aggs = materialize(
        df.groupBy(*keys).agg(agg_struct.alias("_totals"), count("*").alias("_size"))
    )
    hot_groups = (
        group_aggs.filter(col("_size") >= hot_rows)
        .orderBy(desc("_size"))
        .limit(MAX_BROADCAST_GROUPS)
    )

    salted = null_safe_join(
        df,
        broadcast(hot_groups.select(*keys, col("_totals").alias("_hot"))),
        keys,
        "left",
    )
    key_hash, row_salt = F.hash(*keys), row_hash(df)
    salted = salted.withColumn(
        "_route", when(col("_hot").isNull(), key_hash).otherwise(row_salt)
    )
    joined = null_safe_join(
        salted, group_aggs.withColumn("_route", key_hash), [*keys, "_route"], "left"
    )
    return joined.select(
        *df.columns,
        *(coalesce("_hot", "_totals")[name].alias(name) for name in aggregates),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_rows: int = HOT_GROUP_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the skewed keys of ``left``, including the null key.

    Each of the hottest keys, at most ``MAX_BROADCAST_GROUPS``, gets a number of salts based on its row count, and
    the matching rows of ``right`` are replicated for each salt. ``left`` is read twice, unless ``sizes`` provides
    the ``count`` of each key.
    """
    sizes = (left.groupBy(*keys).count() if sizes is None else sizes).filter(
        col("count") >= hot_rows
    )
    num_salts = (
        least(ceil(col("count") * 8 / hot_rows), lit(MAX_SALTS))
        .cast("int")
        .alias("_salts")
    )
    hot_keys = broadcast(
        materialize(
            sizes.orderBy(desc("count"))
            .limit(MAX_BROADCAST_GROUPS)
            .select(*keys, num_salts)
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted = null_safe_join(left, hot_keys, keys, "left").withColumn(
        "_salt", pmod(row_hash(left), num_salts)
    )
    replicated = null_safe_join(right, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows with mergeable partial results: ``combine`` merges two of them in order."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows, or null if there is none."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
    )


def total(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: zeroifnull(earlier) + zeroifnull(later)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **columns: RunningAggregate,
) -> DataFrame:
    """Give every row aggregates over the rows before it in its group: lags, running totals and positions.

    The rows are cut into even slices by a range partitioning on keys and order, so a huge group, or the whole
    table if there are no keys, spreads over many slices. Each slice is scanned alone. Only a slice's first group
    can have begun earlier, so what is carried between slices is one row per slice, and that is broadcast.
    """
    partition_window = Window.partitionBy("_slice").orderBy(*keys, *order)
    preceding_rows = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Range boundaries are sampled, so checkpoint to keep them consistent across the two reads below.
    partials = materialize(
        df.repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
        .withColumn("_head", lag("_slice").over(partition_window).isNull())
        .withColumn("_tail", lead("_slice").over(partition_window).isNull())
        .withColumns(
            {
                name: agg.fold(agg.value).over(preceding_rows)
                for name, agg in columns.items()
            }
        )
    )

    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {
        f"_carried_{name}": agg.fold(
            when(col("_tail"), agg.combine(col(name), agg.value))
        ).over(preceding_partitions)
        for name, agg in columns.items()
    }
    boundary_rows = partials.filter(col("_head") | col("_tail"))
    carry_df = (
        boundary_rows.withColumns(carry_cols)
        .filter("_head")
        .select("_slice", *keys, *carry_cols)
    )

    final_cols = [
        agg.combine(col(f"_carried_{name}"), col(name)).alias(name)
        for name, agg in columns.items()
    ]
    return null_safe_join(
        partials, broadcast(carry_df), ["_slice", *keys], "left"
    ).select(*df.columns, *final_cols)


def with_running_aggregates_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    hot_rows: int = HOT_GROUP_ROWS,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates for high-cardinality keys of which few are hot, such as customer IDs.

    Only groups of about ``hot_rows`` rows or more use ``with_running_aggregates``. All others use a plain window,
    which needs one shuffle. Hot keys are detected by sampling, which affects a group's code path but never its result.
    """
    df = materialize_as_table(df)
    min_samples = min(SAMPLES_PER_HOT_GROUP, hot_rows)
    sample_counts = (
        df.select(*keys)
        .sample(min_samples / hot_rows, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_draws"))
    )
    hot_keys, hot_key_count = materialize_with_metric(
        sample_counts.filter(col("_draws") >= min_samples), count("*")
    )
    if not hot_key_count:
        return _with_window_aggregates(df, keys, order, columns)
    flagged = flag_shared_keys(df, hot_keys, keys, "_hot")
    hot_result = with_running_aggregates(flagged.filter("_hot"), keys, order, **columns)
    return (
        _with_window_aggregates(flagged.filter("NOT _hot"), keys, order, columns)
        .unionByName(hot_result)
        .drop("_hot")
    )


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.combine(lit(None), agg.fold(agg.value).over(preceding_rows))
            for name, agg in columns.items()
        }
    )
