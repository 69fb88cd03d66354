"""Shared Spark configuration for tests."""

# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
