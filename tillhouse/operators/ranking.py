"""Top-N selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from tillhouse.operators.joins import flag_shared_keys, maybe_sharing_keys
from tillhouse.scratch import materialize


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``. Null keys form one group.

    Spark plans a filtered row number as a partial group limit before the shuffle, so each map task emits at most
    ``n`` rows per key. A heavily skewed key therefore costs no more than any other.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``; ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def keep_first_where(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], predicate: Column
) -> DataFrame:
    """Compute ``keep_first(...).where(predicate)`` efficiently for a highly selective predicate.

    The filter cannot be pushed down, because a key's first row may not satisfy it. Instead, the input is prefiltered
    to keys with at least one matching row, so few other rows are shuffled.
    """
    return keep_first(
        maybe_sharing_keys(rows, rows.filter(predicate), keys), keys, order
    ).filter(predicate)


def flag_groups(
    rows: DataFrame, keys: Sequence[str], having: Column, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the groups that satisfy the aggregate ``having``, allowing false positives.

    Only a hash of each key is shuffled, so this can cheaply restrict expensive work to, say, the few duplicate keys.
    Keys with colliding hashes are evaluated as one group, and all rows of a key get the same flag. ``rows`` should be
    materialized.
    """
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    matching_hashes = materialize(
        hashed.groupBy("_key_hash").agg(having.alias(flag_col)).filter(col(flag_col))
    )
    return flag_shared_keys(hashed, matching_hashes, ["_key_hash"], flag_col).drop(
        "_key_hash"
    )
