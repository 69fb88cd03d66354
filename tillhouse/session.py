"""SparkSession setup and utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import Columns, to_ddl

Name = TypeVar("Name")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_MEMORY = "4g"
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    metastore: bool = False,
) -> SparkSession:
    """Get or create a session. With ``metastore``, warehouse tables persist across applications."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def create_local_session(
    num_cores: int,
    settings: Mapping[str, str] | None = None,
    *,
    metastore: bool = False,
) -> SparkSession:
    """Create a local session with one shuffle partition per core and driver-side partition discovery."""
    local_settings = {
        "spark.driver.memory": LOCAL_MEMORY,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    return build_session(
        f"local[{num_cores}]",
        {**local_settings, **(settings or {})},
        metastore=metastore,
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply default settings without overriding any that the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps executors busy during an action's final tasks and commit. All actions finish before an error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Any]]
) -> dict[Name, Any]:
    """Run named actions with ``run_concurrently`` and return their results keyed by name."""
    return dict(zip(actions, run_concurrently(spark, actions.values())))


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals and generating rows."""
    return spark.range(0, 1, numPartitions=1).select()


def create_report_df(
    spark: SparkSession, records: Iterable[Any], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a small collection of report objects, one column per named attribute."""
    records = list(records)
    arrow_table = pa.table(
        {name: [getattr(record, name) for record in records] for name in columns}
    )
    return spark.createDataFrame(arrow_table, to_ddl(columns))
