"""Write check results to the audit log and query it for failures and failure streaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
)

from tillhouse.functions.aggregates import only_if
from tillhouse.functions.dates import as_date
from tillhouse.operators.constraints import violates_length, violates_range
from tillhouse.operators.joins import null_safe_join, union_by_name
from tillhouse.quality.checks import FAILED, PASSED
from tillhouse.schemas import AUDIT, STAGING, TableSpec
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# Baseline count per run and check result: the number of identical audit rows before the run first logged it.
AUDIT_MARKERS = TableSpec(
    STAGING,
    "dq_checks_marks",
    {"run": "string", **AUDIT.columns, "held_before": "bigint"},
)


def log_checks(
    warehouse: Warehouse, results: DataFrame, checked_at: Column
) -> DataFrame:
    """Log passes and failures with timestamp ``checked_at`` and return them, materialized to avoid recomputation."""
    results = materialize(results)
    warehouse.table(AUDIT).append(
        results.withColumn("datetime", checked_at).select(*AUDIT.columns)
    )
    return results


def log_checks_once(
    warehouse: Warehouse, results: DataFrame, checked_at: Column, run_id: str
) -> int:
    """Log a run's check results idempotently across retries and return the number of rows appended.

    Audit rows have no unique key and duplicates are valid, so missing rows are detected by comparing counts.
    """
    audit_table = warehouse.table(AUDIT)
    markers_table = warehouse.table(AUDIT_MARKERS)
    audit_cols = list(AUDIT.columns)
    incoming_df = results.withColumn("datetime", checked_at).select(
        *audit_cols, lit(1).alias("due")
    )
    counts = union_by_name([incoming_df, audit_table.read()]).groupBy(*audit_cols)
    counts = counts.agg(
        count("due").alias("due"), count_if(isnull("due")).alias("held")
    ).filter("due > 0")
    counts = materialize(counts.withColumn("run", lit(run_id)))
    markers_table.append_missing(
        counts.select("run", *audit_cols, col("held").alias("held_before")),
        ["run", *audit_cols],
    )
    joined_df = null_safe_join(
        counts, markers_table.read(), ["run", *audit_cols], "inner"
    )
    missing_copies = explode(
        array_repeat(lit(0), expr("int(held_before + due - held)"))
    )
    return audit_table.append(
        joined_df.withColumn("copy", missing_copies).select(*audit_cols)
    )


def import_outcomes(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Append results that satisfy the audit table's constraints and return the rejected rows with violation flags."""
    flagged_df = results.withColumns(
        {"bad_result": violates_range(AUDIT), "bad_length": violates_length(AUDIT)}
    )
    is_invalid = col("bad_result") | col("bad_length")
    warehouse.table(AUDIT).append(flagged_df.filter(~is_invalid).select(*AUDIT.columns))
    return flagged_df.filter(is_invalid)


def failed_checks(audit_df: DataFrame) -> DataFrame:
    """Return the rows whose check result equals ``FAILED``."""
    return audit_df.filter(col("dq_check_result") == FAILED)


def find_failure_streaks(audit_df: DataFrame) -> DataFrame:
    """Return one row per check and streak of failing days. Days without a result neither end nor extend a streak.

    Failing days are grouped into streaks by the next day on which the check passed.
    """
    check_keys = ["table_name", "dq_check_name"]
    daily_status_df = (
        audit_df.dropna(subset=[*check_keys, "datetime"])
        .filter(col("dq_check_result").isin(PASSED, FAILED))
        .groupBy(*check_keys, as_date("datetime").alias("day"))
        .agg((F.max("dq_check_result") == FAILED).alias("failed"))
    )
    lookahead_window = Window.partitionBy(*check_keys).orderBy(desc("day"))
    return (
        daily_status_df.withColumn(
            "recovered_on", F.min(only_if(~col("failed"), "day")).over(lookahead_window)
        )
        .filter("failed")
        .groupBy(*check_keys, "recovered_on")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("failed_days"),
        )
        .select(*check_keys, "first_day", "last_day", "failed_days", "recovered_on")
    )
