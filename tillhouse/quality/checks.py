"""Data quality checks. Each produces rows whose ``dq_check_result`` is 0 for a pass and 1 for a failure."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    stack,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tillhouse.functions.aggregates import sum_counts, only_if
from tillhouse.functions.dates import as_date, explode_date_range, in_range
from tillhouse.functions.orders import is_refund
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import AUDIT, Feed
from tillhouse.session import create_single_row_df
from tillhouse.sources.shop_files import extract_shop_from_path

PASSED = 0
FAILED = 1
# Check names used in the audit log.
FILE_CHECK = "file_sensor"
WEEK_ON_WEEK_CHECK = "customers_week_on_week"
# Default expected count and relative tolerance for the distinct customer check.
EXPECTED_CUSTOMERS = 3
TOLERANCE = Decimal("0.1")


@dataclass(frozen=True)
class Check:
    """A named metric, which may be an aggregate, and its pass condition."""

    name: str
    observed: Column
    passes: Column


def check_status(condition: Column) -> Column:
    """Build the ``dq_check_result`` column from a pass condition, treating null as a failure."""
    return (
        when(condition, PASSED)
        .otherwise(FAILED)
        .cast(AUDIT.columns["dq_check_result"])
        .alias("dq_check_result")
    )


def within_tolerance(observed: Column, expected: Column, tolerance: Decimal) -> Column:
    """Return whether a count is within a relative tolerance of ``expected``. Decimals keep the bounds exact."""
    return F.abs(observed - expected) <= expected * lit(Decimal(str(tolerance)))


def not_null_check(table_name: str, column: str = "customer_id") -> Check:
    """Build a check that passes if the column contains no nulls."""
    null_count = count_if(isnull(column))
    return Check(f"{table_name}_isNull", null_count, null_count == 0)


def distinct_count(
    table_name: str,
    column: str = "customer_id",
    expected: int = EXPECTED_CUSTOMERS,
    tolerance: Decimal = TOLERANCE,
) -> Check:
    """Build a check that passes if the column's distinct non-null count is within tolerance of ``expected``."""
    count = count_distinct(column)
    return Check(
        f"check_row_count_{table_name}",
        count,
        within_tolerance(count, lit(expected), tolerance),
    )


def file_arrival_check(arrived: bool) -> Check:
    """Build a check that passes if the feed's file was found."""
    return Check(FILE_CHECK, lit(int(arrived)), lit(arrived))


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in a single scan and return one result row per check."""
    result_structs = [
        struct(
            lit(check.name).alias("dq_check_name"),
            check.observed.cast("bigint").alias("observed"),
            check_status(check.passes),
        )
        for check in checks
    ]
    aggregated_df = df.agg(array(*result_structs).alias("outcomes"))
    return aggregated_df.select(lit(table_name).alias("table_name"), inline("outcomes"))


def check_truthy(
    metrics: DataFrame,
    checks: Mapping[str, Sequence[str]],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Check that the values in a single-row result are truthy. ``checks`` maps check names to ``metrics`` columns.

    A check fails if the row is missing or any of its values is 0, false, empty or null. To check multiple groups at
    once, pass their keys in ``groups``; ``metrics`` should then have at most one row per key.
    """
    keys = [] if groups is None else groups.columns
    result_structs = [
        struct(
            lit(name).alias("dq_check_name"),
            check_status(bool_and(_all_truthy(metrics.schema, columns))),
        )
        for name, columns in checks.items()
    ]
    df = metrics.withColumn("_measured", lit(True))
    if groups is not None:
        df = groups.join(df, keys, "left")
    return (
        df.groupBy(*keys)
        .agg(array(*result_structs).alias("outcomes"))
        .select(*keys, inline("outcomes"))
    )


def check_order_batches(
    increments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Run four sanity checks on each day's raw order batch. A day without a batch fails all four."""
    metrics = (
        increments.filter(col("business_date").between(start_date, end_date))
        .groupBy("business_date")
        .agg(
            F.count("*").alias("rows"),
            count_distinct("customer_id").alias("customers"),
            F.sum(only_if(is_refund(), "payment_amount")).alias("refunds"),
            bool_and(isnotnull("date_time")).alias("dated"),
            F.min("status").alias("lowest_status"),
        )
    )
    checks = {
        "has_customers": ["rows", "customers"],
        "has_refunds": ["refunds"],
        "all_dated": ["dated"],
        "status_named": ["lowest_status"],
    }
    date_spine = create_single_row_df(increments.sparkSession).select(
        explode_date_range(start_date, end_date).alias("business_date")
    )
    return check_truthy(metrics, checks, date_spine)


def check_feeds_present(
    lines: DataFrame, feeds: Sequence[Feed], days: Sequence[date]
) -> DataFrame:
    """Check that each known shop delivered each feed on each day. Missing and zero-byte files fail."""
    file_stats = lines.groupBy("file_path").agg(
        count_distinct("delivery_id").alias("deliveries"),
        bool_or(col("line_text") != "").alias("filled"),
    )
    shops = lines.select(extract_shop_from_path().alias("shop")).dropna()
    expected_files = (
        shops.distinct()
        .withColumn("business_date", explode(lit(list(days)).cast("array<date>")))
        .withColumn("table_name", explode(lit([feed.name for feed in feeds])))
        .withColumn(
            "file_path",
            concat("shop", lit("/"), "business_date", "table_name", lit(".csv")),
        )
    )
    return expected_files.join(file_stats, "file_path", "left").select(
        "shop",
        "business_date",
        "table_name",
        lit(FILE_CHECK).alias("dq_check_name"),
        zeroifnull("deliveries").alias("deliveries"),
        check_status(col("filled")),
    )


def check_customers_week_on_week(
    log_df: DataFrame,
    table_name: str,
    start_date: date,
    end_date: date,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Compare each day's distinct customer count with the same weekday of the previous week."""
    counts = (
        log_df.filter(in_range(start_date - timedelta(weeks=1), end_date))
        .groupBy(as_date().alias("day"))
        .agg(count_distinct("customer_id").alias("customers"))
    )
    # Emit each count twice: as the observed value for its own day and as the expected value a week later.
    zero = lit(0).cast("bigint")
    stacked_counts = stack(
        lit(2), "day", "customers", zero, date_add("day", 7), zero, "customers"
    )
    date_spine = create_single_row_df(log_df.sparkSession).select(
        explode_date_range(start_date, end_date).alias("business_date")
    )
    comparison_df = (
        union_by_name(
            [
                date_spine,
                counts.select(
                    stacked_counts.alias("business_date", "observed", "expected")
                ),
            ]
        )
        .filter(col("business_date").between(start_date, end_date))
        .groupBy(lit(table_name).alias("table_name"), "business_date")
        .agg(
            sum_counts("observed").alias("observed"),
            sum_counts("expected").alias("expected"),
        )
    )
    condition = within_tolerance(col("observed"), col("expected"), tolerance)
    return comparison_df.select(
        "*", lit(WEEK_ON_WEEK_CHECK).alias("dq_check_name"), check_status(condition)
    )


def _all_truthy(schema: StructType, columns: Sequence[str]) -> Column:
    condition = col("_measured")
    for name in columns:
        condition &= _is_truthy(col(name), schema[name].dataType)
    return condition.eqNullSafe(True)


def _is_truthy(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, BooleanType):
        return value
    if isinstance(dtype, NumericType):
        return value != 0
    if isinstance(dtype, (StringType, BinaryType)):
        return length(value) > 0
    if isinstance(dtype, (ArrayType, MapType)):
        return size(value) > 0
    return value.isNotNull()
