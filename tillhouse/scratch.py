"""Scratch directories and checkpoints on shared storage, so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = _create_temp_dir(
                spark, f"file://{tempfile.gettempdir()}", "session"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use for large data, an expensive final stage or iterative self-joins.

    A checkpoint runs the final stage twice and retains the optimizer's size estimate. Each self-join squares that
    estimate, until computing it takes longer than the job. Reading back from files resets it to the actual size.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the result of ``materialize_as_table`` and an aggregate metric observed in the same pass."""
    observation = Observation()
    return (
        materialize_as_table(rows.observe(observation, metric.alias("measure"))),
        observation.get["measure"],
    )


def _create_temp_dir(spark: SparkSession, parent_dir: str, label: str) -> str:
    return storage.make_temp_folder(
        spark, f"{parent_dir}/tillhouse-{label}-{uuid.uuid4().hex}"
    )
