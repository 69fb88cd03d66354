"""Null-aware aggregate and ratio expressions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.schemas import TOTAL_TYPE


def to_money(amount: str | Column) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_money(amount: str | Column) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return to_money(F.sum(amount))


def sum_counts(count: str | Column) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def only_if(condition: Column, column: str) -> Column:
    """Return the column's value where the condition is true, otherwise null so that aggregates ignore it."""
    return when(condition, col(column))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest non-null weight, breaking ties by the smallest value."""
    both_non_null = col(value_col).isNotNull() & col(weight_col).isNotNull()
    return F.min(
        when(
            both_non_null,
            struct((-col(weight_col)).alias("rank"), col(value_col).alias("value")),
        )
    )["value"]
