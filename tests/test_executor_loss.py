"""Test that results stay correct when shuffle output is lost mid-job, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.catalog import all_queries, get_reference_sql

EXECUTOR_LOSS_INTERVAL_SECONDS = 0.7
NUM_EXECUTOR_LOSSES = 3


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map output several times to force Spark to recompute the affected stages."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not stop_event.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    ["initial_load", "merge_order_increments", "customer_history", "stream_sessions"],
)
def test_stage_recomputation_preserves_results(
    spark, awkward_snapshot, as_if_large, name
):
    query = all_queries()[name]
    with losing_shuffle_output(spark):
        assert_matches_sql(
            query(spark, awkward_snapshot), get_reference_sql(query), awkward_snapshot
        )
