"""Parquet tables in the session catalog, with insert, upsert and delete support.

Plain Parquet has no transactions. Each table assumes a single writer, and an interrupted job is recovered by rerunning
it. Data that a job cannot recompute is never overwritten in place: the new version is written to a new directory,
then the table or partition location is updated in the catalog. Obsolete files are left to the storage lifecycle policy.
"""

import atexit
import posixpath
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, zeroifnull

from tillhouse.functions.dates import date_literals
from tillhouse.operators.constraints import ConstraintViolation, conform_to_schema
from tillhouse.operators.joins import find_missing_rows, union_by_name
from tillhouse.schemas import MART, STAGING, TableSpec, to_ddl
from tillhouse.scratch import materialize, create_scratch_dir

Days = Collection[date | None]
SaveFn = Callable[[DataFrameWriter], None]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _WrittenPartitions(NamedTuple):
    rows: int
    copies: int
    days: set[date | None]


@dataclass(frozen=True)
class Table:
    """A catalog table. Writes match columns by name, enforce the spec and return the number of rows written."""

    spark: SparkSession
    name: str
    spec: TableSpec

    def ensure(self) -> "Table":
        """Create the table if it is absent. One of that name with other columns is refused."""
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.columns)}) USING parquet"
        if self.spec.partition:
            statement += f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self.spec.partition})"
        self.spark.sql(statement)
        if (actual_columns := self.read().columns) != list(self.spec.columns):
            raise ConstraintViolation(
                f"{self.name} exists with other columns: {', '.join(actual_columns)}"
            )
        return self

    def reset(self) -> "Table":
        """Drop the table and recreate it empty with its declared schema."""
        if self.spark.catalog.tableExists(self.name):
            # Spark only creates a table if its default location is empty, so point it back there before dropping it.
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {self._folder(self.spec.name)!r}"
            )
            self.spark.sql(f"DROP TABLE {self.name}")
        return self.ensure()

    def read(self, *columns: str | Column) -> DataFrame:
        """Read the given columns, or all columns by default."""
        df = self.spark.table(self.name)
        return df.select(*columns) if columns else df

    def read_days(self, days: Days) -> DataFrame:
        """Read the given partitions and prune the rest. ``None`` selects the null partition."""
        return self.read().filter(self.in_days(days))

    def in_days(self, days: Days) -> Column:
        """Return a predicate matching rows in the given partitions. It never evaluates to null."""
        partition_col = col(self.spec.partition)
        matches_day = partition_col.isNotNull() & partition_col.isin(
            date_literals(day for day in days if day is not None)
        )
        return matches_day | partition_col.isNull() if None in days else matches_day

    def days(self) -> set[date | None]:
        """Return the partition dates registered in the catalog."""
        return _parse_partition_dates(
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def append(self, df: DataFrame) -> int:
        return self._write(df, self._inserting(overwrite=False)).rows

    def append_summaries(self, df: DataFrame, copies: str) -> tuple[int, int]:
        """Append rows whose ``copies`` column counts their source rows. Return the written and source row counts."""
        write_stats = self._write(df, self._inserting(overwrite=False), copies=copies)
        return write_stats.rows, write_stats.copies

    def insert_select(self, df: DataFrame, columns: Sequence[str]) -> int:
        """Append by position into the listed columns, leaving the others null."""
        return self.append(df.toDF(*columns))

    def append_unique(self, df: DataFrame, key: str) -> int | None:
        """Append the whole batch. If any of its non-null keys already exists, write nothing and return ``None``."""
        if not self.read(key).join(df, key, "left_semi").isEmpty():
            return None
        return self.append(df)

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], among: Column | None = None
    ) -> int:
        """Append only rows with new keys, using null-safe equality, so that retries are idempotent.

        ``among`` is an optional predicate that limits which existing rows are checked.
        """
        existing_df = self.read() if among is None else self.read().filter(among)
        return self.append(find_missing_rows(df, existing_df, keys))

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which may be derived from it. Old data remains until the write completes."""
        if self.spec.partition:
            return (
                self.swap_days(df, existing_days)
                if (existing_days := self.days())
                else self.append(df)
            )
        version_dir = self._new_version()
        write_stats = self._write(df, lambda writer: writer.parquet(version_dir))
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {version_dir!r}")
        return write_stats.rows

    def truncate(self) -> None:
        """Delete all rows."""
        self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def replace_days(self, df: DataFrame, days: Days) -> int:
        """Overwrite the partitions present in ``df``, and drop any in ``days`` that receive no rows."""
        write_stats = self._write(df, self._inserting(overwrite=True))
        self.drop_days(set(days) - write_stats.days)
        return write_stats.rows

    def swap_days(self, df: DataFrame, days: Days, *, rebalance: bool = True) -> int:
        """Like ``replace_days``, but swap each partition's location atomically. Use for data with no other copy."""
        version_dir = self._new_version()
        partition_col = self.spec.partition
        existing_days = self.days()
        write_stats = self._write(
            df,
            lambda writer: writer.partitionBy(partition_col).parquet(version_dir),
            rebalance=rebalance,
        )
        for day in write_stats.days:
            alter_clause = (
                f"{self._partition(day)} SET"
                if day in existing_days
                else f"ADD {self._partition(day)}"
            )
            location = f"{version_dir}/{partition_col}={day or NULL_PARTITION}"
            self.spark.sql(
                f"ALTER TABLE {self.name} {alter_clause} LOCATION {location!r}"
            )
        self.drop_days(set(days) - write_stats.days)
        return write_stats.rows

    def drop_days(self, days: Days) -> None:
        """Drop whole partitions without reading them."""
        if days:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._partition, days))}"
            )

    def upsert(self, updates_df: DataFrame, key: str) -> None:
        """Insert ``updates_df``, replacing all existing rows with matching keys. Null keys never match."""
        updates_df = materialize(updates_df)
        self._rewrite(updates_df.select(key), key, [updates_df])

    def delete_keys(self, keys: DataFrame, key: str) -> None:
        """Delete the rows whose key appears in ``keys``."""
        self._rewrite(materialize(keys.select(key)), key, [])

    def _rewrite(
        self, delete_keys_df: DataFrame, key: str, insert_dfs: list[DataFrame]
    ) -> None:
        """Apply deletes and inserts by copy-on-write. In a partitioned table, rewrite only the affected partitions."""
        partition_col = self.spec.partition
        if not partition_col:
            self.overwrite(
                union_by_name(
                    [self.read().join(delete_keys_df, key, "left_anti"), *insert_dfs]
                )
            )
            return
        affected_df = union_by_name(
            df.select(partition_col)
            for df in [self.read().join(delete_keys_df, key, "left_semi"), *insert_dfs]
        )
        if days := collect_distinct_days(affected_df, partition_col):
            self.swap_days(
                union_by_name(
                    [
                        self.read_days(days).join(delete_keys_df, key, "left_anti"),
                        *insert_dfs,
                    ]
                ),
                days,
            )

    def _write(
        self,
        df: DataFrame,
        save_fn: SaveFn,
        *,
        rebalance: bool = True,
        copies: str | None = None,
    ) -> _WrittenPartitions:
        """Write ``df`` and return the row counts and partitions written.

        Metrics are observed in the final stage, where each task is counted only once.
        """
        df = conform_to_schema(df, self.spec, carry=[copies] if copies else [])
        metrics = [
            count("*").alias("rows"),
            zeroifnull(F.sum(copies or lit(1))).alias("copies"),
        ]
        if partition_col := self.spec.partition:
            # Rebalancing produces a few large files per partition while still splitting skewed ones across tasks.
            df = df.hint("rebalance", partition_col) if rebalance else df
            partition_value = coalesce(
                col(partition_col).cast("string"), lit(NULL_PARTITION)
            )
            metrics.append(collect_set(partition_value).alias("days"))
        observation = Observation()
        save_fn(df.observe(observation, *metrics).select(*self.spec.columns).write)
        observed = observation.get
        return _WrittenPartitions(
            observed["rows"],
            observed["copies"],
            _parse_partition_dates(observed.get("days", ())),
        )

    def _inserting(self, overwrite: bool) -> SaveFn:
        return lambda writer: writer.insertInto(self.name, overwrite=overwrite)

    def _partition(self, day: date | None) -> str:
        return f"PARTITION ({self.spec.partition} = {'NULL' if day is None else repr(day.isoformat())})"

    def _new_version(self) -> str:
        return self._folder(f"{self.spec.name}.versions/{uuid.uuid4().hex}")

    def _folder(self, relative_path: str) -> str:
        namespace = self.spark.catalog.getDatabase(self.name.partition(".")[0])
        return posixpath.join(unquote(namespace.locationUri), relative_path)


def _parse_partition_dates(values: Iterable[str | None]) -> set[date | None]:
    return {
        None if value in (None, NULL_PARTITION) else date.fromisoformat(value)
        for value in values
    }


def collect_distinct_days(df: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates to the driver. The result is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(column).distinct().collect()}


class Warehouse:
    """The ``staging`` and ``mart`` namespaces. A prefix lets several warehouses share one catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        if not re.fullmatch(r"[A-Za-z0-9_]*", prefix):
            raise ValueError(
                f"A namespace prefix holds only letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self._tables: dict[str, Table] = {}
        self._creating = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that is deleted on application exit."""
        warehouse = cls(
            spark, create_scratch_dir(spark, "warehouse"), f"tmp_{uuid.uuid4().hex}_"
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_temp_namespaces, warehouse.prefix)
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it and its namespace if they do not exist."""
        namespace = f"{self.prefix}{spec.layer}"
        name = f"{namespace}.{spec.name}"
        with self._creating:
            if name not in self._tables:
                location_clause = (
                    f" LOCATION {posixpath.join(self.root, namespace)!r}"
                    if self.root
                    else ""
                )
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {namespace}{location_clause}"
                )
                self._tables[name] = Table(self.spark, name, spec).ensure()
        return self._tables[name]


def _drop_temp_namespaces(prefix: str) -> None:
    """Drop a temporary warehouse's namespaces from a persistent catalog."""
    if spark := SparkSession.getActiveSession():
        for layer in (STAGING, MART):
            spark.sql(f"DROP SCHEMA IF EXISTS {prefix}{layer} CASCADE")
