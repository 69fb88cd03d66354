"""Exactly-once file ingestion, deduplicated by file name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, length, lit

from tillhouse.functions.csv_text import NULL_TOKENS
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.skew import (
    total,
    with_group_aggregates,
    with_running_aggregates,
)
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.scratch import materialize_as_table
from tillhouse.sources.csv_records import RECORD_POSITION_COLUMNS
from tillhouse.sources.feeds import group_paths_by_header, read_feed
from tillhouse.streaming.batches import process_available, process_files
from tillhouse.streaming.tables import BatchLog


class LandingZone:
    """A folder that stores the lines from the first delivery of each file name, plus a manifest of landed files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._lines = BatchLog(spark, f"{folder}/lines", LINE_COLUMNS)
        self._names = BatchLog(
            spark, f"{folder}/names", {"file_path": "string", "delivery_id": "bigint"}
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Land the lines that arrived since the last call. The stream must be in delivery order."""
        process_available(stream, f"{self.folder}/checkpoint", self.land)

    def land(self, lines: DataFrame, batch_id: int) -> None:
        """Write the lines of each file's first delivery, whether it started in this batch or an earlier one."""
        manifest_df = self._names.read(
            [prior_id for prior_id in self._names.batch_ids() if prior_id < batch_id]
        )
        deliveries_df = with_group_aggregates(
            union_by_name([lines, manifest_df]),
            ["file_path"],
            first_delivery=F.min("delivery_id"),
        )
        new_lines_df = deliveries_df.filter(
            isnull("batch_id") & (col("delivery_id") == col("first_delivery"))
        )
        self._lines.write(new_lines_df.select(*LINE_COLUMNS), batch_id)
        self._names.write(
            self._lines.read([batch_id]).select("file_path", "delivery_id").distinct(),
            batch_id,
        )

    def land_inbox(self, lines: DataFrame) -> int:
        """Land the new files from a full inbox and return the batch ID. Only for zones with no streaming writer."""
        batch_id = max(self._names.batch_ids(), default=-1) + 1
        self.land(lines.join(self._names.read(), "file_path", "left_anti"), batch_id)
        return batch_id

    def lines(self, after: int | None = None) -> DataFrame:
        """Return the landed lines, optionally limited to batch IDs greater than ``after``."""
        batch_ids = [
            batch_id
            for batch_id in self._lines.batch_ids()
            if after is None or batch_id > after
        ]
        return self._lines.read(batch_ids).drop("batch_id")

    def files(self) -> DataFrame:
        """Return the non-empty line count and character count for each landed file."""
        return (
            self.lines()
            .groupBy("file_path", "delivery_id")
            .agg(
                count_if(col("line_text") != "").alias("line_count"),
                F.sum(length("line_text")).alias("char_count"),
            )
        )


def ingest_new_files(
    inbox: str,
    archive: BatchLog,
    checkpoint: str,
    defaults: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> None:
    """Parse the unprocessed CSV files in ``inbox`` with ``read_feed`` and append them to ``archive``.

    Each file is mapped to the archive schema by its own header. Missing columns get their default or null, and extra
    columns are dropped. If ``id`` is missing, increasing IDs are generated in arrival and file order. Files are tracked
    by name, so an overwritten file is not ingested again.
    """
    spark = archive.spark
    columns = archive.spec.columns
    default_exprs = {
        name: lit((defaults or {}).get(name)).cast(dtype).alias(name)
        for name, dtype in columns.items()
    }

    def parse_files(paths: list[str], batch_id: int) -> DataFrame:
        df = read_feed(
            spark, paths, columns, null_tokens=null_tokens, with_position=True
        )
        if "id" in columns and "id" not in df.columns:
            df = with_running_aggregates(
                materialize_as_table(df), [], RECORD_POSITION_COLUMNS, id=total(lit(1))
            )
            df = df.withColumn("id", col("id") + (batch_id << 40))
        return df.select(
            *(name if name in df.columns else default_exprs[name] for name in columns)
        )

    def append_batch(_: DataFrame, paths: list[str], batch_id: int) -> None:
        if path_groups := [
            group
            for header, group in group_paths_by_header(spark, paths).items()
            if header
        ]:
            archive.write(
                union_by_name(parse_files(group, batch_id) for group in path_groups),
                batch_id,
            )

    process_files(spark, inbox, checkpoint, append_batch)
