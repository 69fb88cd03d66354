"""Compact the small files that repeated appends leave in a table's daily partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.skew import row_hash
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Table, collect_distinct_days

TARGET_FILE_BYTES = 128 * 2**20


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return each partition's file count (``files``) and total size (``bytes``) without reading any data columns."""
    files_df = table.read(
        table.spec.partition, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(table.spec.partition).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions with more files than their size requires, and return the number of partitions rewritten.

    Each partition is swapped atomically, so an interruption cannot lose or duplicate rows. If compaction shrinks a
    partition enough to need even fewer files, it is compacted again, so a second run is a no-op.
    """
    partition_col = table.spec.partition
    compacted_days = set()
    while True:
        stats_df = get_partition_file_stats(table).withColumn(
            "_wanted", ceil(col("bytes") / target_bytes)
        )
        fragmented_df = materialize(
            stats_df.filter("files > _wanted").select(partition_col, "_wanted")
        )
        if not (days := collect_distinct_days(fragmented_df, partition_col)):
            return len(compacted_days)
        df = table.read_days(days)
        compacted_df = null_safe_join(
            df, broadcast(fragmented_df), [partition_col], "inner"
        )
        compacted_df = compacted_df.repartition(
            partition_col, pmod(row_hash(df), "_wanted")
        )
        table.swap_days(compacted_df.drop("_wanted"), days, rebalance=False)
        compacted_days |= days
