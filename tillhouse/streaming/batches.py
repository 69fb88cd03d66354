"""Helpers for streaming from file sources and processing each micro-batch once."""

import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ranking import flag_groups, keep_first
from tillhouse.schemas import Columns, to_ddl
from tillhouse.scratch import materialize_as_table
from tillhouse.session import session_defaults

# Deduplication keys never expire, so keep state on disk and checkpoint it incrementally. Checkpoints upload new state
# files rather than a changelog: these streams stop once caught up and would replay the changelog on every restart.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark ignores and stops tracking files that are over a week older than the newest file.
MAX_FILE_AGE = "36500d"
# Micro-batch size limits when processing a backlog: bytes for Parquet, file count for CSV.
MAX_BATCH_BYTES = 64 * 2**30
FILES_PER_BATCH = 1_000

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    columns: Columns,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first. Each micro-batch contains at least one file."""
    reader = spark.readStream.schema(to_ddl(columns)).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(inbox)


def process_files(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    handle: Callable[[DataFrame, list[str], int], None],
    files_per_batch: int | None = FILES_PER_BATCH,
) -> None:
    """Run ``process_available`` on files that ``handle`` reads itself, given their ``uri`` rows, paths and batch ID."""
    file_schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(file_schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    files_df = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(inbox)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := sorted(unquote(row.uri) for row in batch_df.collect()):
            handle(batch_df, paths, batch_id)

    process_available(
        files_df.select(col("_metadata.file_path").alias("uri")),
        checkpoint,
        handle_batch,
    )


def process_deduplicated(
    stream: DataFrame,
    checkpoint: str,
    handle: BatchHandler,
    keys: Sequence[str] = ("uniq_id",),
    order: Sequence[str | Column] = ("id",),
    wanted: Column | str = "true",
) -> None:
    """Run ``process_available`` on the first row per key, if that row matches ``wanted``. Null keys compare equal.

    The state store holds only the keys seen so far and identifies the new keys in each batch. For each new key, the
    first row by ``order`` in that batch is kept, whereas ``dropDuplicates`` would keep an arbitrary one. Most keys are
    new and unique, so their rows pass through without a sort or shuffle.
    """
    new_keys_df = stream.select(*keys).dropDuplicates().withColumn("_new", lit(True))
    is_data_row = isnull("_new")
    needs_dedup = (count("_new") == 0) | (count_if(is_data_row) > 1)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = flag_groups(batch_df, keys, needs_dedup, "_doubtful")
        candidates_df = materialize_as_table(batch_df.filter("_doubtful"))
        deduped_df = keep_first(candidates_df.filter(is_data_row), keys, order)
        deduped_df = null_safe_join(
            deduped_df, candidates_df.filter("_new").select(*keys), keys, "left_semi"
        )
        deduped_df = deduped_df.union(batch_df.filter(is_data_row & ~col("_doubtful")))
        handle(
            materialize_as_table(deduped_df.filter(wanted).drop("_new", "_doubtful")),
            batch_id,
        )

    process_available(
        new_keys_df.unionByName(stream, allowMissingColumns=True),
        checkpoint,
        deduplicate_batch,
    )


def process_available(stream: DataFrame, checkpoint: str, handle: BatchHandler) -> None:
    """Call ``handle`` on each micro-batch of data that arrived since the checkpoint, then stop.

    After a failure, Spark retries the unfinished batch with the same rows and ID, so ``handle`` must be idempotent.
    Each batch is materialized, so ``handle`` can read it multiple times.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in an isolated session with AQE disabled and its own cache of table listings.
        # A global temp view exposes the batch to the caller's session, where skew join optimization still applies.
        view_name = f"batch_{uuid.uuid4().hex}"
        materialize_as_table(batch_df).createGlobalTempView(view_name)
        try:
            handle(
                spark.table(
                    f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                ),
                batch_id,
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    with session_defaults(spark, STATE_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint)
    query.awaitTermination()
