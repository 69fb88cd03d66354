"""Equi-joins with explicit null semantics."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, count, expr, isnotnull, lit

BLOOM_FILTER_WORDS = 1 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The result keeps the left side's key columns."""
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def maybe_sharing_keys(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Prefilter a large table to the rows whose keys occur in ``batch`` (null-safe), allowing false positives.

    The batch's keys populate a blocked Bloom filter of at most ``words`` 64-bit words, which is broadcast and probed
    during the scan, so the table is not shuffled. With the default size, the false positive rate is 3% at eight
    million keys. A far larger batch saturates the filter, which hurts performance but never causes false negatives.
    """
    return stored.join(*_build_bloom_filter(stored, batch, keys, words), "left_semi")


def flag_shared_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` to a large table, marking the rows that ``maybe_sharing_keys`` would keep."""
    joined = stored.join(
        *_build_bloom_filter(stored, batch, keys, BLOOM_FILTER_WORDS), "left"
    )
    return joined.withColumn(flag_col, isnotnull("_word")).drop("_word", "_bits")


def _build_bloom_filter(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return the filter's non-zero words and a join condition that checks all four of a row's bits in its word."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"pmod({hash_sql}, {words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    stored_types = dict(stored.dtypes)
    batch_keys = batch.select(
        *(col(key).cast(stored_types[key]).alias(key) for key in keys)
    )
    bloom_filter = batch_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bloom_filter), (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )


def sharing_keys(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored rows whose keys occur in ``batch`` (null-safe), prefiltering to minimize the shuffle."""
    return null_safe_join(
        maybe_sharing_keys(stored, batch, keys),
        batch.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def find_missing_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not in ``stored``. A plain anti join would shuffle all stored keys."""
    return null_safe_join(
        batch,
        maybe_sharing_keys(stored.select(*keys), batch, keys).distinct(),
        keys,
        "left_anti",
    )


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent row."""
    return child.dropna(subset=[key]).join(parent.select(key), key, "left_anti")


def filter_keys_not_in(
    source: DataFrame, stored: DataFrame, key: str, null_blocks: bool = True
) -> DataFrame:
    """Return the source rows whose key is ``NOT IN`` the stored keys, following SQL null semantics.

    All rows are returned if ``stored`` is empty, and none if it has a null key, unless ``null_blocks`` is false.
    Spark's own ``NOT IN`` broadcasts the stored keys regardless of size; handling the null cases first allows a plain
    anti join.
    """
    row_count, non_null_count = stored.agg(count("*"), count(key)).first()
    if row_count == 0:
        return source
    if null_blocks and non_null_count < row_count:
        return source.filter(lit(False))
    return find_orphan_rows(source, stored, key)
