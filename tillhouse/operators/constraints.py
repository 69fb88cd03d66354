"""Type, length and range constraints that Parquet tables cannot enforce natively."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    left,
    length,
    lit,
    raise_error,
    rtrim,
    when,
)

from tillhouse.schemas import TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


def to_dataframe_type(declared_type: str) -> str:
    """Map a declared column type to its DataFrame type, converting ``varchar(n)`` to ``string``."""
    return declared_type if _parse_length_limit(declared_type) is None else "string"


def validate_or_raise(
    is_valid: Column, value: Column, result: Column, error_prefix: str
) -> Column:
    """Return an expression that yields ``result``, or raises on evaluation if ``value`` is non-null and invalid."""
    message = concat(lit(f"{error_prefix}: "), value.cast("string"))
    return when(value.isNotNull() & ~is_valid, raise_error(message)).otherwise(result)


def conform_to_schema(
    df: DataFrame, spec: TableSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Cast and reorder columns to the table schema, fill missing ones with null and append the ``carry`` columns.

    Decimals are rounded. A value that overflows its type, is too long or is out of range fails the write before
    anything is committed, whether or not the session is in ANSI mode.
    """
    input_types = dict(df.dtypes)
    if undeclared := [
        name for name in input_types if name not in (*spec.columns, *carry)
    ]:
        raise ConstraintViolation(f"{spec.name} has no column {', '.join(undeclared)}")

    def conform_column(name: str, dtype: str) -> Column | str:
        if name not in input_types:
            return expr(f"CAST(NULL AS {dtype}) AS `{name}`")
        if input_types[name] == spec.columns[name] and name not in spec.ranges:
            return name
        value = col(name)
        if input_types[name] != dtype:
            cast = value.try_cast(dtype)
            value = validate_or_raise(
                cast.isNotNull(),
                value,
                cast,
                f"{spec.name}.{name} does not fit {dtype}",
            )
        if limit := _parse_length_limit(spec.columns[name]):
            message = f"{spec.name}.{name} exceeds the length limit of {limit}"
            value = validate_or_raise(
                length(rtrim(value)) <= limit, value, left(value, lit(limit)), message
            )
        if name in spec.ranges:
            low, high = spec.ranges[name]
            message = f"{spec.name}.{name} is outside {low} to {high}"
            value = validate_or_raise(value.between(low, high), value, value, message)
        return value.alias(name)

    return df.select(
        *(
            conform_column(name, to_dataframe_type(dtype))
            for name, dtype in spec.columns.items()
        ),
        *carry,
    )


def violates_range(spec: TableSpec) -> Column:
    """Return a predicate matching rows that violate a range constraint. Nulls are not violations."""
    return _any_of(
        ~col(name).between(low, high) for name, (low, high) in spec.ranges.items()
    )


def violates_length(spec: TableSpec) -> Column:
    """Return a predicate matching rows that exceed a column's length limit. As in SQL, trailing spaces are ignored."""
    limits = {name: _parse_length_limit(dtype) for name, dtype in spec.columns.items()}
    return _any_of(
        length(rtrim(name)) > limit
        for name, limit in limits.items()
        if limit is not None
    )


def _parse_length_limit(declared_type: str) -> int | None:
    match = re.fullmatch(r"varchar\((\d+)\)", declared_type)
    return int(match[1]) if match else None


def _any_of(conditions: Iterable[Column]) -> Column:
    predicate = lit(False)
    for condition in conditions:
        predicate |= condition.eqNullSafe(True)
    return predicate
