"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the rows whose key hash starts with the shard's prefix. A bucket is split on the next bit only when it
exceeds the byte limit, so as a corpus grows, every shard that still fits keeps its name and its rows. Implemented
entirely in Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import maybe_sharing_keys, union_by_name
from tillhouse.operators.skew import total, with_running_aggregates
from tillhouse.scratch import materialize_as_table

HASH_BITS = 63
BITS_PER_PASS = 12
MAX_BROADCAST_BUCKETS = 500_000


def assign_shards(
    df: DataFrame,
    max_bytes: int,
    keys: Sequence[str] = ("doc_id",),
    size: Column | None = None,
    *,
    shard_column: str = "shard",
    broadcast_buckets: int = MAX_BROADCAST_BUCKETS,
) -> DataFrame:
    """Add a column with each row's shard name: ``h`` followed by the hash prefix bits, such as ``h0110``.

    ``size`` is the row size in bytes and defaults to the byte length of ``text``; null counts as 0. A shard exceeds
    ``max_bytes`` only if it holds a single oversized row. Null keys are hashed like any other value. Rows with equal
    keys cannot be split by hash, so if their total size exceeds the limit they are distributed in parallel across
    overflow pages, such as ``h0110-2``. An existing ``shard_column`` is overwritten and other columns pass through.
    Empty input produces an empty result.

    Rows are not shuffled as long as the directory has at most ``broadcast_buckets`` buckets.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    size = octet_length(col("text").cast("string")) if size is None else size
    hashed = df.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(*keys), 64 - HASH_BITS).alias("hash"),
        zeroifnull(size.cast("long")).alias("size"),
    )
    buckets = split_buckets(hashed.drop("row"), max_bytes)
    has_overflow = (col("bytes") > max_bytes) & (col("rows") > 1)
    bucket_count, overflow_count = buckets.agg(
        count("*"), count_if(has_overflow)
    ).first()

    def join_buckets(bucket_subset: DataFrame) -> DataFrame:
        return _lookup_buckets(
            hashed,
            bucket_subset,
            bucket_count.bit_length(),
            bucket_count <= broadcast_buckets,
        )

    sharded = join_buckets(buckets.filter(~has_overflow)).select("row", "name")
    if overflow_count:
        sharded = sharded.union(
            _assign_overflow_pages(
                join_buckets(buckets.filter(has_overflow)), max_bytes
            )
        )
    return sharded.select(
        col("row").withField(shard_column, col("name")).alias("row")
    ).select("row.*")


def write_shards(sharded: DataFrame, path: str, shard_column: str = "shard") -> None:
    """Write one Parquet file per shard, partitioned by ``shard_column``. ``path`` must not already exist."""
    sharded.repartition(shard_column).write.partitionBy(shard_column).parquet(path)


def split_buckets(hashed: DataFrame, max_bytes: int) -> DataFrame:
    """Compute the non-empty buckets (``depth``, ``prefix``, ``rows``, ``bytes``) from rows of ``hash`` and ``size``.

    Each pass aggregates the rows of oversized buckets map-side by their next ``BITS_PER_PASS`` hash bits, and derives
    that many levels of splits from the totals. A million shards take two passes.
    """
    needs_split = (col("bytes") > max_bytes) & (col("lowest") < col("highest"))
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    is_parent_split = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    pending = materialize_as_table(hashed)
    leaf_dfs = []
    min_depth = 0
    while True:
        max_depth = min(min_depth + BITS_PER_PASS, HASH_BITS)
        tree = _aggregate_by_prefix(pending, min_depth, max_depth).withColumn(
            "exists", (col("depth") == 0) | is_parent_split
        )
        tree = materialize_as_table(tree.filter("exists").drop("exists"))
        leaf_dfs.append(tree.filter(~needs_split))
        oversized = tree.filter(needs_split & (col("depth") == max_depth))
        if oversized.isEmpty():
            return union_by_name(leaf_dfs)
        # False positives from finalized buckets are harmless: their parents at deeper levels are never split.
        pending = maybe_sharing_keys(
            pending.withColumn("prefix", _hash_prefix("hash", lit(max_depth))),
            oversized,
            ["prefix"],
        )
        min_depth = max_depth + 1


def _aggregate_by_prefix(
    hashed: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Compute the row count, total bytes and hash range for each prefix of ``min_depth`` to ``max_depth`` bits."""
    prefix_totals = hashed.groupBy(
        _hash_prefix("hash", lit(max_depth)).alias("cell")
    ).agg(
        count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    levels = prefix_totals.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return levels.groupBy(
        "depth", _hash_prefix("lowest", col("depth")).alias("prefix")
    ).agg(
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def _lookup_buckets(
    hashed: DataFrame, buckets: DataFrame, directory_depth: int, broadcast: bool
) -> DataFrame:
    """Join each row to its bucket through a directory with one ``slot`` per prefix of ``directory_depth`` bits.

    Shallower buckets are replicated across all their slots, while deeper buckets share a slot. The directory therefore
    has at most three times as many entries as buckets, regardless of the maximum depth.
    """
    depth = lit(directory_depth)
    shard_name = concat(lit("h"), lpad(F.bin("prefix"), col("depth"), lit("0")))
    slots = explode(
        sequence(_hash_prefix("lowest", depth), _hash_prefix("highest", depth))
    )
    directory = buckets.select(
        slots.alias("slot"), "lowest", "highest", shard_name.alias("name")
    )
    join_condition = (_hash_prefix("hash", depth) == col("slot")) & col("hash").between(
        col("lowest"), col("highest")
    )
    return hashed.join(
        F.broadcast(directory) if broadcast else directory, join_condition
    )


def _assign_overflow_pages(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign rows to overflow pages.

    Each row is allocated a power-of-two fraction of a page, largest first, so no row crosses a page boundary.
    """
    rows_per_page = greatest(expr(f"{max_bytes} div greatest(size, 1)"), lit(1))
    page_bits = max_bytes.bit_length()
    page_share = call_function(
        "shiftleft", lit(1).cast("long"), page_bits - length(F.bin(rows_per_page))
    )
    df = df.select(
        "row",
        "name",
        page_share.alias("share"),
        monotonically_increasing_id().alias("tie"),
    )
    df = with_running_aggregates(
        materialize_as_table(df),
        ["name"],
        [desc("share"), "tie"],
        before=total(col("share")),
    )
    return df.select("row", concat_ws("-", "name", shiftright("before", page_bits - 1)))


def _hash_prefix(hash_column: str, bits: Column) -> Column:
    return call_function("shiftright", col(hash_column), HASH_BITS - bits)
