"""Stage uploaded order files as they arrive, parsing each by its own header and deduplicating by business key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    struct,
    to_json,
    when,
)

from tillhouse.sources.csv_records import read_records
from tillhouse.sources.shop_files import percent_decode
from tillhouse.sources.uploads import (
    FILE_COLUMNS,
    RECORD_KEY,
    UPLOADED_ORDERS,
    validate_uploads,
    store_rejected_uploads,
)
from tillhouse.sources.warehouse import Warehouse, collect_distinct_days
from tillhouse.streaming.batches import (
    FILES_PER_BATCH,
    process_files,
    process_deduplicated,
    read_parquet_stream,
)
from tillhouse.streaming.tables import BatchLog


def stage_uploads(
    warehouse: Warehouse,
    inbox: str,
    folder: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> None:
    """Stage new files from ``<inbox>/delivery_id=<n>/file_path=<escaped name>/``, keeping state in ``folder``.

    Files are processed in arrival order. One stream validates them and records rejections. A second stream stages
    the first accepted record per ``uniq_id``, plus every accepted record whose ``uniq_id`` is null.
    """
    spark = warehouse.spark
    staging = warehouse.table(UPLOADED_ORDERS)
    accepted_log = BatchLog(spark, f"{folder}/accepted", UPLOADED_ORDERS.columns)

    def validate_batch(files_df: DataFrame, paths: list[str], batch_id: int) -> None:
        records_df = read_records(spark, paths).withColumn(
            "_part", _parse_delivery_uri(col("_part"))
        )
        uploads = validate_uploads(
            records_df,
            files_df.select(_parse_delivery_uri(col("uri")).alias("file")).select(
                "file.*"
            ),
        )
        store_rejected_uploads(warehouse, uploads)
        accepted_log.write(uploads.accepted, batch_id)

    def append_batch(batch_df: DataFrame, _: int) -> None:
        in_delivery_range = col("delivery_id").between(
            *batch_df.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        )
        retry_filter = (
            staging.in_days(collect_distinct_days(batch_df, "business_date"))
            & in_delivery_range
        )
        staging.append_missing(batch_df.drop("keyless"), RECORD_KEY, among=retry_filter)

    process_files(spark, inbox, f"{folder}/files", validate_batch, files_per_batch)
    if accepted_log.batch_ids():
        orders_df = read_parquet_stream(
            spark, accepted_log.folder, UPLOADED_ORDERS.columns, batch_bytes=None
        )
        orders_df = orders_df.withColumn(
            "keyless", when(isnull("uniq_id"), to_json(struct(*RECORD_KEY)))
        )
        process_deduplicated(
            orders_df,
            f"{folder}/keys",
            append_batch,
            ["uniq_id", "keyless"],
            list(FILE_COLUMNS),
        )


def _parse_delivery_uri(uri: Column) -> Column:
    """Parse the partition directories in a file URI into a struct of ``FILE_COLUMNS``."""
    pattern = r"/delivery_id=(-?\d+)/file_path=([^/]*)/[^/]*$"
    delivery_id, encoded_name = (
        regexp_extract(uri, pattern, group) for group in (1, 2)
    )
    path_error = raise_error(
        concat(
            lit("An upload must lie in delivery_id=<n>/file_path=<name>/, unlike "), uri
        )
    )
    file_struct = struct(
        delivery_id.cast("bigint").alias("delivery_id"),
        percent_decode(percent_decode(encoded_name)).alias("file_path"),
    )
    return when(delivery_id == "", path_error).otherwise(file_struct)
