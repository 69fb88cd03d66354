"""Strict parsing of individual CSV lines and cells.

Spark's CSV reader tolerates malformed quoting and applies one header to all files. These expressions
detect malformed lines instead, so they can be quarantined with a rejection reason.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Cell values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PREFIX_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
# A strict field may contain quotes only if it is quoted. In a lenient field, only a leading quote is special.
STRICT_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"|[^",]*+)'
LENIENT_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"|(?!")[^,\r\n]*+)'
# Matches up to the next unquoted line break, even if the record is malformed.
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED_PREFIX_PATTERN}"?|")++'
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def split_fields(line: Column, field: str = STRICT_FIELD_PATTERN) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({field}),"))
    has_valid_quoting = _matches(line, f"{field}(?:,{field})*+")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text is valid lenient CSV except for an unterminated final quoted field."""
    return _matches(
        text, rf"(?:{LENIENT_FIELD_PATTERN}[,\r\n])*+{_QUOTED_PREFIX_PATTERN}"
    )


def ends_outside_quotes(text: Column) -> Column:
    """Check whether the text is valid lenient CSV."""
    return _matches(
        text, rf"{LENIENT_FIELD_PATTERN}(?:[,\r\n]{LENIENT_FIELD_PATTERN})*+"
    )


def parse_header_record(record: str) -> list[str]:
    """Parse column names from a header record using lenient quoting rules."""
    if not re.fullmatch(
        f"{LENIENT_FIELD_PATTERN}(?:,{LENIENT_FIELD_PATTERN})*", record
    ):
        raise ValueError(f"Malformed CSV header: {record:.200}")
    fields = re.findall(f"({LENIENT_FIELD_PATTERN}),", f"{record},")
    return [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in fields
    ]


def deduplicate_column_names(
    names: Sequence[str], declared_names: Collection[str] = ()
) -> list[str]:
    """Make column names unique under Spark's case-insensitive name resolution.

    Append the column index to any name that is empty, is a duplicate, or differs only in case from an earlier or
    declared name.
    """
    reserved_names = {name.lower() for name in declared_names}
    unique_names = {"": None}
    for index, name in enumerate(names):
        while name.lower() in unique_names or (
            name.lower() in reserved_names and name not in declared_names
        ):
            name = f"{name}_{index}"
        unique_names[name.lower()] = name
    return list(unique_names.values())[1:]


def unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def extract_header_names(line: Column) -> Column:
    """Return the column names in a header line, or an empty array if the line is empty or has malformed quoting."""
    names = when(line != "", transform(split_fields(line), unquote))
    return coalesce(names, array().cast("array<string>"))


def unquote_fields(fields: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Unquote each field, converting unquoted empty fields and null tokens (quoted or not) to null."""
    null_values = ["", *null_tokens, *(f'"{token}"' for token in null_tokens)]
    return transform(
        fields, lambda field: when(~field.isin(null_values), unquote(field))
    )


def parse_cell(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid or out of range.

    Integers may end in ``.0``, amounts are plain decimals rounded half away from zero, and timestamps use
    ``yyyy-MM-dd HH:mm:ss``. Whitespace is not trimmed.
    """
    if data_type == "string":
        return text
    if data_type == "bigint":
        pattern = rf"({_INTEGER_PATTERN})(?:\.0)?"
    elif data_type == "timestamp_ntz":
        pattern = f"({_TIMESTAMP_PATTERN})"
    elif data_type == "double" or data_type.startswith("decimal"):
        pattern = f"({_DECIMAL_PATTERN})"
    else:
        raise ValueError(f"CSV cells cannot be read as {data_type}")
    return regexp_extract(text, rf"\A{pattern}\z", 1).try_cast(data_type)


def infer_column_type(text: Column) -> Column:
    """Aggregate to the narrowest of bigint, double and string that fits every value, or string if all are null."""
    is_bigint = when(
        text.isNotNull(),
        _matches(text, _INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
    )
    is_numeric = _matches(text, _DECIMAL_PATTERN)
    return (
        when(bool_and(is_bigint), "bigint")
        .when(bool_and(is_numeric), "double")
        .otherwise("string")
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
