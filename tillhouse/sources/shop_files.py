"""Parse raw CSV files from affiliated shops, where each file has its own header and any line may be invalid.

Files are represented as a table of lines (``schemas.LINE_COLUMNS``) and named ``<shop>/<yyyy-MM-dd><feed>.csv``. All
files are parsed in one pass, and the lines of a large file are distributed across tasks like any other rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    regexp_extract,
    replace,
    size,
    struct,
    substring_index,
    transform,
    unix_millis,
    url_decode,
    when,
)

from tillhouse.functions.csv_text import (
    unquote_fields,
    extract_header_names,
    infer_column_type,
    parse_cell,
    split_fields,
)
from tillhouse.operators.ranking import keep_first
from tillhouse.operators.skew import (
    total,
    with_group_aggregates,
    with_running_aggregates,
)
from tillhouse.schemas import LINE_COLUMNS, STAGING, Feed, TableSpec
from tillhouse.scratch import materialize
from tillhouse.sources.csv_records import position

QUARANTINE = TableSpec(
    STAGING,
    "rejected_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    },
)


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``<input_dir>/<shop>/*.csv`` as numbered lines, using each file's modification time as its delivery id."""
    raw_df = spark.read.text(
        input_dir, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    delivery_id = unix_millis("_metadata.file_modification_time").alias("delivery_id")
    lines = with_running_aggregates(
        raw_df.select("value", delivery_id, *position()),
        ["_part"],
        ["_split", "_row"],
        lines_before=total(lit(1)),
    )
    relative_path = percent_decode(substring_index("_part", "/", -2))
    return lines.select(
        "delivery_id", relative_path, col("lines_before") + 1, "value"
    ).toDF(*LINE_COLUMNS)


def percent_decode(uri_component: Column) -> Column:
    """Decode a percent-encoded URI component, preserving literal plus signs."""
    return url_decode(replace(uri_component, lit("+"), lit("%2B")))


def is_feed_file(feed: Feed, day: date | None = None) -> Column:
    """Check whether a line's file name matches the feed and, if given, the business date."""
    return col("file_path").endswith(
        f"/{day}{feed.name}.csv" if day else f"{feed.name}.csv"
    )


def extract_shop_from_path() -> Column:
    """Extract the shop from the first directory in ``file_path``; null if there is none."""
    return when(col("file_path").contains("/"), substring_index("file_path", "/", 1))


def extract_date_from_file_name() -> Column:
    """Extract the business date from the file name prefix; null if there is none."""
    return regexp_extract(
        "file_path", r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1
    ).try_cast("date")


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed records from one feed's files. Valid records are typed, and invalid records have a rejection ``reason``."""

    feed: Feed
    records: DataFrame

    def accepted(self) -> DataFrame:
        """Return all valid records, including duplicates."""
        return self._output(self.records.filter(isnull("reason")))

    def unique(self) -> DataFrame:
        """Deduplicate valid records by key within each file, keeping the first. Keep all if a file has no key column."""
        if not self.feed.is_log:
            return self.accepted()
        valid_df = self.records.filter(isnull("reason")).withColumn(
            "apart", when(~col("keyed"), col("line_no"))
        )
        return self._output(
            keep_first(valid_df, ["file_path", "uniq_id", "apart"], ["line_no"])
        )

    def rejected(self) -> DataFrame:
        return self.records.filter(isnotnull("reason")).select(*QUARANTINE.columns)

    def _output(self, records: DataFrame) -> DataFrame:
        return records.select("file_path", "line_no", *self.feed.columns, "extras")


def parse_files(lines: DataFrame, feed: Feed, day: date | None = None) -> ParsedFiles:
    """Parse the first delivery of each of the feed's files against its schema, optionally for a single day.

    Columns are matched by exact name, using the first of any duplicates. Missing columns and missing trailing fields
    are null, unless the feed has a default for a missing column. Undeclared columns are collected in ``extras``.
    """
    records = with_header(
        lines.filter(is_feed_file(feed, day)),
        places=lambda header_names: get_column_positions(
            lit(list(feed.columns)), header_names
        ),
        unknown=lambda header_names: array_except(
            header_names, lit(list(feed.delivered_columns))
        ),
    ).filter("is_record")

    extra_values = transform(col("unknown"), cell_named)
    parsed_df = with_typed_columns(records, feed).select(
        "file_path",
        "line_no",
        *feed.columns,
        when(size("unknown") > 0, map_from_arrays("unknown", extra_values)).alias(
            "extras"
        ),
        array_contains("names", "uniq_id").alias("keyed"),
        "reason",
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
    )
    return ParsedFiles(feed, materialize(parsed_df))


def with_typed_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's columns from ``cells`` at the indexes in ``places``, and add the first rejection ``reason``."""
    cell_indexes = {name: col("places")[i] for i, name in enumerate(feed.columns)}
    raw_values = {name: get("cells", index) for name, index in cell_indexes.items()}
    raw_values |= {
        name: when(cell_indexes[name] < 0, default).otherwise(raw_values[name])
        for name, default in feed.defaults.items()
    }
    reason = when(isnull("cells"), "broken quoting").when(
        size("cells") > size("names"), "surplus fields"
    )
    for name, data_type in feed.columns.items():
        if data_type != "string":
            reason = reason.when(
                raw_values[name].isNotNull() & isnull(name),
                f"{name} does not fit {data_type}",
            )
    typed_df = records.withColumns(
        {
            name: parse_cell(raw_values[name], data_type)
            for name, data_type in feed.columns.items()
        }
    )
    return typed_df.withColumn("reason", reason)


def infer_types(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column in each feed."""
    feed_name = coalesce(*(when(is_feed_file(feed), feed.name) for feed in feeds))
    return profile_columns(
        with_header(lines.filter(feed_name.isNotNull())), feed_name.alias("feed")
    )


def profile_columns(lines_with_header: DataFrame, *group_columns: Column) -> DataFrame:
    """Compute the inferred type, non-null count and null count of each CSV column in the output of ``with_header``."""
    # Keep malformed lines and the header, with null values, so that columns of header-only files are still listed.
    cells = lines_with_header.withColumn("counts", is_well_formed_record()).withColumn(
        "column_name", explode(array_distinct("names"))
    )
    cells = cells.withColumn(
        "text", when(col("counts"), cell_named(col("column_name")))
    )
    return cells.groupBy(*group_columns, "column_name").agg(
        infer_column_type(col("text")).alias("inferred_type"),
        count("text").alias("value_count"),
        (count_if("counts") - count("text")).alias("null_count"),
    )


def is_well_formed_record() -> Column:
    """Whether a line ``with_header`` is a record with sound quoting and no surplus fields."""
    return col("is_record") & isnotnull("cells") & (size("cells") <= size("names"))


def cell_named(name: Column) -> Column:
    """Return a line's value for the first column with the given name; null if there is no such column."""
    return get("cells", _place(name, col("names")))


def detect_header_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compare each delivery's header with the expected schema: ``id`` followed by the feed's declared columns."""
    line = struct("line_no", "line_text")
    deliveries = (
        lines.filter(is_feed_file(feed))
        .groupBy("delivery_id", "file_path")
        .agg(
            F.min(line)["line_text"].alias("header"),
            count_if(col("line_text") != "").alias("filled"),
        )
        .withColumn("names", extract_header_names(col("header")))
    )
    expected_columns = lit(list(feed.delivered_columns))
    return deliveries.select(
        "delivery_id",
        "file_path",
        array_join(array_except(expected_columns, "names"), ",").alias(
            "missing_columns"
        ),
        array_join(
            F.filter("names", lambda name: ~array_contains(expected_columns, name)), ","
        ).alias("extra_columns"),
        (
            array_intersect("names", expected_columns)
            != array_intersect(expected_columns, "names")
        ).alias("reordered"),
        (col("filled") - (col("header") != "").cast("int")).alias("data_lines"),
    )


def with_header(
    lines: DataFrame, **derived_columns: Callable[[Column], Column]
) -> DataFrame:
    """Split the lines of each file's first delivery into string ``cells`` and add the header's column ``names``.

    ``derived_columns`` computes additional columns from the header names, once per file.
    """
    first_line = F.min(struct("delivery_id", "line_no", "line_text"))
    header_names = extract_header_names(first_line["line_text"])
    lines_with_header = with_group_aggregates(
        lines.select(*LINE_COLUMNS),
        ["file_path"],
        first_delivery=first_line["delivery_id"],
        header_no=first_line["line_no"],
        names=header_names,
        **{name: derive(header_names) for name, derive in derived_columns.items()},
    )
    return lines_with_header.filter(
        col("delivery_id") == col("first_delivery")
    ).withColumns(
        {
            "is_record": (col("line_no") > col("header_no")) & (col("line_text") != ""),
            "cells": unquote_fields(split_fields(col("line_text"))),
        }
    )


def get_column_positions(column_names: Column, header_names: Column) -> Column:
    """Return the zero-based index of each column's first occurrence in the header, or -1 if it is missing."""
    return transform(column_names, lambda name: _place(name, header_names))


def _place(name: Column, header_names: Column) -> Column:
    return array_position(header_names, name).cast("int") - 1
