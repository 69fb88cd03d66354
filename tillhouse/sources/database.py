"""Read and write tables in an external relational database over JDBC."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from tillhouse.scratch import materialize

JDBC_URL_SETTING = "spark.tillhouse.jdbc.url"
ROWS_PER_REQUEST = 10_000
MAX_LOAD_ATTEMPTS = 3
# Tables created here include this hash bucket column so that JDBC reads partition evenly.
BUCKET_COLUMN = "row_bucket"
NUM_BUCKETS = 1024


@dataclass(frozen=True)
class Database:
    """A JDBC client. Executors use at most ``connections`` concurrent connections to read and write."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.tillhouse.jdbc.url``.

        A local session without that setting falls back to an in-memory Derby database, visible only to its own process.
        """
        if url := spark.conf.get(JDBC_URL_SETTING, None):
            return cls(spark, url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {JDBC_URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        system = spark._jvm.java.lang.System
        system.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def ensure(self, df: DataFrame, table: str) -> None:
        """Create the table if it does not exist, using the DataFrame's schema plus the bucket column."""
        self._write(
            df.limit(0).withColumn(BUCKET_COLUMN, lit(None).cast("int")),
            table,
            "ignore",
        )

    def append(self, df: DataFrame, table: str) -> int:
        """Atomically append rows by column name, creating the table if needed, and return the number written.

        Tasks commit independently, so retrying one that fails just after its commit would write duplicates. Tasks
        therefore write to a staging table. Once its row count matches the batch, one statement inserts it into the target.
        """
        self.ensure(df, table)
        batch = materialize(df.repartition(self.connections))
        if BUCKET_COLUMN in self._reader().load(dbtable=table).columns:
            batch = batch.withColumn(
                BUCKET_COLUMN,
                pmod(F.hash(monotonically_increasing_id()), lit(NUM_BUCKETS)),
            )
        row_count = batch.count()
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(map(self._quoted, batch.columns))
        self._write(batch.limit(0), staging_table, "errorifexists")
        try:
            for _ in range(MAX_LOAD_ATTEMPTS):
                self._write(batch, staging_table, "append")
                if (
                    self._query(f"SELECT COUNT(*) AS loaded FROM {staging_table}")[0]
                    == row_count
                ):
                    self._execute(
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                    )
                    return row_count
                self._execute(f"DELETE FROM {staging_table}")
        finally:
            self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Repeated tasks spoiled all {MAX_LOAD_ATTEMPTS} attempts to load {table}"
        )

    def read(self, table: str, split_by: str = BUCKET_COLUMN) -> DataFrame:
        """Read a table in parallel. Tables created elsewhere need an evenly distributed integer ``split_by`` column."""
        partition_column = self._quoted(split_by)
        lower_bound, upper_bound = self._query(
            f"SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}"
        )
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
        }
        return (
            self._reader()
            .load(dbtable=table, numPartitions=self.connections, **partition_options)
            .drop(BUCKET_COLUMN)
        )

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": ROWS_PER_REQUEST,
            "preferTimestampNTZ": True,
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(**options)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.option("batchsize", ROWS_PER_REQUEST).jdbc(
            self.url, table, mode, dict(self.properties)
        )

    def _query(self, statement: str) -> tuple:
        """Push an aggregate query down to the database and return its single result row."""
        return self._reader().load(query=statement).first()

    def _execute(self, statement: str) -> None:
        """Execute a DDL or DML statement in its own transaction. Spark's JDBC source cannot run these."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _quoted(self, name: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)
