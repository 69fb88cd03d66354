"""Idempotent Parquet streaming sinks. Each micro-batch writes its own folder once, so retries have no effect."""

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull, lit

from tillhouse.operators.constraints import conform_to_schema
from tillhouse.operators.joins import maybe_sharing_keys, sharing_keys, union_by_name
from tillhouse.operators.ranking import keep_first
from tillhouse.schemas import STAGING, Columns, TableSpec, to_ddl
from tillhouse.session import create_single_row_df
from tillhouse.sources import storage
from tillhouse.sources.warehouse import collect_distinct_days

COMPACTION_INTERVAL = 8


class BatchLog:
    """An append-only table partitioned by ``batch_id`` and, optionally, by the non-null date column ``day``."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: Columns, day: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.spec = TableSpec(STAGING, folder, columns, day)

    def batch_ids(self) -> list[int]:
        matches = (
            re.fullmatch(r"batch_id=(\d+)", name)
            for name in storage.list_folder(self.spark, self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch unless it already exists."""
        df = conform_to_schema(df, self.spec)
        partition_col = self.spec.partition
        writer = (
            df.hint("rebalance", partition_col).write.partitionBy(partition_col)
            if partition_col
            else df.write
        )
        storage.write_if_absent(self.spark, self._path(batch_id), writer.parquet)

    def read(
        self,
        batch_ids: Sequence[int] | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the given batches and days (all by default), including ``batch_id``. Other partitions are pruned."""
        paths = [
            self._path(batch_id)
            for batch_id in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if days is not None:
            partitions = {f"{self.spec.partition}={day}" for day in days}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in partitions & set(storage.list_folder(self.spark, path))
            ]
        if not paths:
            empty_df = conform_to_schema(
                create_single_row_df(self.spark).filter(lit(False)), self.spec
            )
            return empty_df.withColumn("batch_id", lit(None).cast("bigint"))
        reader = self.spark.read.schema(
            to_ddl({**self.spec.columns, "batch_id": "bigint"})
        )
        return (
            reader.option("basePath", self.folder)
            .parquet(*paths)
            .select(*self.spec.columns, "batch_id")
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key that supports streaming upserts and deletes.

    Each batch writes only its changed rows, and reads return the latest version per key. Compaction is tiered: every
    ``compact_every`` folders in one tier are merged into one in the next. After n batches, a read opens O(log n)
    folders and each row has been rewritten O(log n) times. ``day`` optionally names a date key column to partition by.

    Each batch reads the table state from before that batch, so a retry computes the same changes.
    Files are never deleted; folders superseded by compaction can be expired with storage lifecycle rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Columns,
        values: Columns,
        compact_every: int = COMPACTION_INTERVAL,
        day: str | None = None,
    ):
        if compact_every < 2:
            raise ValueError("A compaction merges at least two batches")
        self.keys = list(keys)
        self.values = list(values)
        self.compact_every = compact_every
        self.day = day
        columns = {**keys, **values, "deleted": "boolean"}
        self._changes = BatchLog(spark, f"{folder}/changes", columns, day)
        self._compacted = BatchLog(spark, f"{folder}/compacted", columns, day)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table state prior to batch ``before``."""
        return self._standing(self._versions(before))

    def lookup(
        self,
        df: DataFrame,
        before: int,
        on: Sequence[str] | None = None,
        *,
        exact: bool = True,
    ) -> DataFrame:
        """Return the rows active prior to batch ``before`` that match ``df`` on the key, or on its subset ``on``.

        Only the date partitions in ``df`` are read, and only versions of matching keys are shuffled and compared.
        With ``exact=False``, a join is skipped and the result may include a few active rows that do not match.
        """
        versions_df = self._versions(
            before, days=collect_distinct_days(df, self.day) if self.day else None
        )
        filter_by_keys = sharing_keys if exact else maybe_sharing_keys
        return self._standing(filter_by_keys(versions_df, df, on or self.keys))

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Write a batch's inserts and updates, plus tombstones for the keys in ``deleted``. Keys must be unique."""
        if deleted is not None:
            df = union_by_name(
                [df, deleted.select(*self.keys, lit(True).alias("deleted"))]
            )
        self._changes.write(df, batch_id)
        if (start_batch_id := self._first_merged(batch_id)) < batch_id:
            merged_df = self._latest(self._versions(batch_id + 1, since=start_batch_id))
            self._compacted.write(
                merged_df if start_batch_id else merged_df.filter(isnull("deleted")),
                batch_id,
            )

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add a batch's increments to the running totals. All value columns must be sums."""
        sum_exprs = [F.sum(name).alias(name) for name in self.values]
        deltas_df = increments_df.groupBy(*self.keys).agg(*sum_exprs)
        self.upsert(
            union_by_name([deltas_df, self.lookup(deltas_df, batch_id)])
            .groupBy(*self.keys)
            .agg(*sum_exprs),
            batch_id,
        )

    def _versions(
        self, before: int | None, since: int = 0, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read row versions for batch IDs in ``[since, before)``, using compacted folders where available."""
        available_ids = set(self._compacted.batch_ids())
        compacted_ids = []
        change_ids = []
        for batch_id in reversed(self._changes.batch_ids()):
            if batch_id < since or (before is not None and batch_id >= before):
                continue
            if batch_id in available_ids:
                compacted_ids.append(batch_id)
                before = self._first_merged(batch_id)
            else:
                change_ids.append(batch_id)
        return union_by_name(
            [
                self._compacted.read(compacted_ids, days),
                self._changes.read(change_ids, days),
            ]
        )

    def _first_merged(self, batch_id: int) -> int:
        """Return the first batch ID in the compaction range that ends at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        return batch_id + 1 - span

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return keep_first(versions_df, self.keys, [desc("batch_id")]).drop("batch_id")

    def _standing(self, versions_df: DataFrame) -> DataFrame:
        return (
            self._latest(versions_df)
            .filter(isnull("deleted"))
            .select(*self.keys, *self.values)
        )
