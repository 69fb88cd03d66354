"""Erase long-inactive customers from the warehouse while preserving sales totals.

Planned erasures are written to an audit log before any table changes, and each table or daily partition is then
replaced atomically. An interrupted run leaves all tables readable, and a rerun completes it with the same audit records.
"""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tillhouse.functions.dates import as_timestamp
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.skew import salted_join
from tillhouse.schemas import ACTIVITY, CUSTOMERS, LOGS, MART, ORDERS, SALES, TableSpec
from tillhouse.scratch import materialize_as_table
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse, collect_distinct_days

CUSTOMER_KEY = "customer_id"
ERASURES = TableSpec(
    MART,
    "erasures",
    {
        "table_name": "string",
        CUSTOMER_KEY: "bigint",
        "action": "string",
        "row_count": "bigint",
        "cutoff": "timestamp_ntz",
    },
)


class ErasureRule(NamedTuple):
    """How to erase a customer from a table: set the ``blanked`` columns to null, or delete the rows if none are listed."""

    spec: TableSpec
    blanked: tuple[str, ...] = ()


ERASURE_RULES = (
    ErasureRule(ORDERS.staging, (CUSTOMER_KEY, "first_name", "last_name")),
    ErasureRule(SALES, (CUSTOMER_KEY,)),
    ErasureRule(ACTIVITY.staging),
    ErasureRule(CUSTOMERS),
)


def erase_inactive(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Erase customers with no order or event at or after ``cutoff``. Return affected row counts per table and customer."""
    row_counts = materialize_as_table(_count_customer_rows(warehouse))
    is_recent = (col("business_date") >= cutoff.date()) & (
        col("date_time") >= as_timestamp(cutoff)
    )
    active = union_by_name(
        warehouse.table(log.staging).read().filter(is_recent).select(CUSTOMER_KEY)
        for log in LOGS
    ).distinct()
    affected = materialize_as_table(
        row_counts.join(active, CUSTOMER_KEY, "left_anti").withColumn(
            "cutoff", as_timestamp(cutoff)
        )
    )
    audit_log = warehouse.table(ERASURES)
    audit_log.append_missing(affected, ["cutoff", "table_name", CUSTOMER_KEY])

    inactive = materialize_as_table(affected.select(CUSTOMER_KEY).distinct())
    totals_before = _totals(warehouse)
    run_concurrently(
        warehouse.spark,
        (
            partial(_apply_erasure_rule, warehouse, rule, inactive)
            for rule in ERASURE_RULES
        ),
    )
    if _totals(warehouse) != totals_before:
        raise ConstraintViolation(
            "The erasure changed the number of orders or their amount"
        )
    if (
        violation := _count_customer_rows(warehouse)
        .join(inactive, CUSTOMER_KEY, "left_semi")
        .first()
    ):
        raise ConstraintViolation(
            f"{violation.table_name} still holds an erased customer"
        )
    return audit_log.read().filter(col("cutoff") == as_timestamp(cutoff)).drop("cutoff")


def _count_customer_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows per customer in each table that has an erasure rule."""

    def count_rows(rule: ErasureRule) -> DataFrame:
        counts = (
            warehouse.table(rule.spec)
            .read(CUSTOMER_KEY)
            .dropna()
            .groupBy(CUSTOMER_KEY)
            .agg(count("*").alias("row_count"))
        )
        action = "anonymised" if rule.blanked else "deleted"
        return counts.withColumns(
            {"table_name": lit(rule.spec.name), "action": lit(action)}
        )

    return union_by_name(map(count_rows, ERASURE_RULES))


def _totals(warehouse: Warehouse) -> set[tuple]:
    tables = (warehouse.table(rule.spec) for rule in ERASURE_RULES if rule.blanked)
    amounts = union_by_name(
        table.read(lit(table.name).alias("name"), "payment_amount") for table in tables
    )
    return set(
        amounts.groupBy("name").agg(count("*"), F.sum("payment_amount")).collect()
    )


def _apply_erasure_rule(
    warehouse: Warehouse, rule: ErasureRule, inactive: DataFrame
) -> None:
    """Rewrite the affected partitions, or the whole table if unpartitioned. Skip tables with no inactive customers."""
    table = warehouse.table(rule.spec)
    partition_col = rule.spec.partition
    customer_days = table.read(
        CUSTOMER_KEY, (col(partition_col) if partition_col else lit(None)).alias("day")
    ).distinct()
    if not (
        affected_days := collect_distinct_days(
            customer_days.join(inactive, CUSTOMER_KEY, "left_semi"), "day"
        )
    ):
        return
    df = table.read_days(affected_days) if partition_col else table.read()
    flagged = salted_join(
        df, inactive.withColumn("_erased", lit(True)), [CUSTOMER_KEY], "left"
    )
    is_retained = isnull("_erased")
    masked_cols = {name: when(is_retained, col(name)) for name in rule.blanked}
    result = (
        flagged.withColumns(masked_cols) if masked_cols else flagged.filter(is_retained)
    ).drop("_erased")
    if partition_col:
        table.swap_days(result, affected_days)
    else:
        table.overwrite(result)
