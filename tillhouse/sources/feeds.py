"""Read and write the retailer's own feeds: a CSV file with a header, or a directory of part files that share one."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    left,
    lit,
    map_from_arrays,
    raise_error,
    substring_index,
    transform,
    when,
)

from tillhouse.functions import csv_text
from tillhouse.functions.csv_text import NULL_TOKENS, infer_column_type, parse_cell
from tillhouse.operators.constraints import validate_or_raise
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import Columns, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources import storage
from tillhouse.sources.csv_records import (
    CHUNK_BYTES,
    RECORD_POSITION_COLUMNS,
    read_first_record,
    read_records,
)

# Quotes are doubled rather than escaped with a backslash, and no value is trimmed.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingFeedError(FileNotFoundError):
    """Raised when a required feed has not been delivered."""


def write_feed(rows: DataFrame, folder: str) -> None:
    """Write CSV part files with headers to a new directory, preserving timestamp and decimal precision."""
    string_df = rows.select(
        *(_quoted_column(name).cast("string").alias(name) for name in rows.columns)
    )
    string_df.write.options(**CSV_DIALECT).csv(folder)


def read_feed(
    spark: SparkSession,
    path: str | list[str],
    columns: Columns | None = None,
    *,
    null_tokens: Sequence[str] = NULL_TOKENS,
    whole_file_bytes: int = CHUNK_BYTES,
    with_position: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, matching columns by name. Types are inferred if ``columns`` is omitted.

    Declared columns are cast, undeclared columns remain strings, and missing columns are not added. Missing trailing
    fields are null. Unnamed or duplicate columns are named by position. Malformed quoting, extra fields or a failed cast
    raise an error. ``with_position`` adds ``RECORD_POSITION_COLUMNS``, which give the file order.

    Files larger than ``whole_file_bytes`` are split across tasks, without affecting the result.
    """
    paths = [path] if isinstance(path, str) else path
    header = read_header(spark, paths)
    if not header:
        raise MissingFeedError(f"There is no header in {', '.join(paths)}")
    fields = col("_fields")
    records = read_records(spark, paths, whole_file_bytes)
    records = records.withColumn(
        "_fields", csv_text.split_fields(col("value"), csv_text.LENIENT_FIELD_PATTERN)
    )
    header_matches = transform(fields, csv_text.unquote).eqNullSafe(lit(list(header)))
    header_check = validate_or_raise(
        header_matches,
        col("_part"),
        lit(False),
        "The header differs from the others in",
    )
    records = records.filter(when(col("is_header"), header_check).otherwise(True))
    is_well_formed = coalesce(array_size(fields) <= len(header), lit(False))
    validated_fields = validate_or_raise(
        is_well_formed, left("value", lit(200)), fields, "Malformed CSV record"
    )
    records = records.withColumn(
        "_cells", csv_text.unquote_fields(validated_fields, null_tokens)
    )

    column_names = csv_text.deduplicate_column_names(
        [*RECORD_POSITION_COLUMNS, *header], columns or ()
    )[len(RECORD_POSITION_COLUMNS) :]
    raw_df = records.selectExpr(
        *(f"get(_cells, {index})" for index in range(len(column_names))),
        *RECORD_POSITION_COLUMNS,
    )
    raw_df = raw_df.toDF(*column_names, *RECORD_POSITION_COLUMNS)
    if columns is None:
        columns = dict(
            zip(
                column_names,
                raw_df.agg(
                    *(infer_column_type(_quoted_column(name)) for name in column_names)
                ).first(),
            )
        )
    typed_columns = [
        _parse_column(name, columns.get(name, "string")) for name in column_names
    ]
    return raw_df.select(
        *typed_columns, *(RECORD_POSITION_COLUMNS if with_position else ())
    )


def read_header(spark: SparkSession, paths: list[str]) -> tuple[str, ...]:
    """Return the column names from the first file that has a header."""
    record = read_first_record(spark, paths)
    return () if record is None else tuple(csv_text.parse_header_record(record))


def group_paths_by_header(
    spark: SparkSession, paths: list[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group paths by header so that each group can share a scan."""
    groups = defaultdict(list)
    for path, header in zip(
        paths,
        run_concurrently(
            spark, (partial(read_header, spark, [path]) for path in paths)
        ),
    ):
        groups[header].append(path)
    return groups


@dataclass(frozen=True)
class Landing:
    """The landing zone for feed deliveries.

    A full export is ``<feed>.csv`` or ``<yyyy-MM-dd><feed>.csv``, and a daily increment is
    ``<yyyy-MM-dd>/<feed>_inc.csv``. ``null_tokens`` is passed to ``read_feed``.

    Reads return typed columns. Undeclared columns are collected in the string map ``extras``, so new columns do not
    break downstream tables. Logs without ``id`` retain ``RECORD_POSITION_COLUMNS`` to preserve file order.
    """

    spark: SparkSession
    folder: str
    null_tokens: Sequence[str] = NULL_TOKENS

    def export_path(self, feed: Feed, day: date | None = None) -> str:
        return f"{self.folder}/{day or ''}{feed.name}.csv"

    def increment_path(self, feed: Feed, day: date) -> str:
        return f"{self.folder}/{day}/{feed.increment_name}.csv"

    def land(self, rows: DataFrame, path: str) -> bool:
        """Write rows as a feed unless one already exists at ``path``. Return whether they were written."""
        return storage.write_if_absent(self.spark, path, partial(write_feed, rows))

    def arrived(self, path: str) -> bool:
        """Return whether the path contains any data, even just a header."""
        return storage.get_total_bytes(self.spark, path) > 0

    def read_export(self, feed: Feed, day: date | None = None) -> DataFrame:
        """Read the feed's full export, using the date-prefixed file if ``day`` is given."""
        return _select_feed_columns(
            feed, self._read(feed, [self._required(self.export_path(feed, day))])
        )

    def read_increments(self, feed: Feed, days: Sequence[date]) -> DataFrame:
        """Read one or more daily increments, adding the ``business_date`` of each row's source file.

        Files with the same header share a scan, so the query plan does not grow with the number of days.
        """
        paths = [self._required(self.increment_path(feed, day)) for day in days]
        date_dir = substring_index(
            substring_index("_part", f"/{feed.increment_name}.csv", 1), "/", -1
        )
        return union_by_name(
            _select_feed_columns(
                feed,
                self._read(feed, path_group),
                date_dir.cast("date").alias("business_date"),
            )
            for path_group in group_paths_by_header(self.spark, paths).values()
        )

    def _required(self, path: str) -> str:
        if not self.arrived(path):
            raise MissingFeedError(f"{path} has not arrived")
        return path

    def _read(self, feed: Feed, paths: list[str]) -> DataFrame:
        return read_feed(
            self.spark,
            paths,
            feed.delivered_columns,
            null_tokens=self.null_tokens,
            with_position=True,
        )


def _select_feed_columns(
    feed: Feed, rows: DataFrame, *additional_columns: Column
) -> DataFrame:
    declared_columns = [name for name in rows.columns if name in feed.delivered_columns]
    undeclared_columns = [
        name
        for name in rows.columns
        if name not in (*declared_columns, *RECORD_POSITION_COLUMNS)
    ]
    output_columns = [*declared_columns, *additional_columns]
    if undeclared_columns:
        output_columns.append(
            map_from_arrays(
                lit(undeclared_columns), array(*map(_quoted_column, undeclared_columns))
            ).alias("extras")
        )
    if "uniq_id" in declared_columns and "id" not in declared_columns:
        output_columns += RECORD_POSITION_COLUMNS
    return rows.select(*output_columns)


def _parse_column(name: str, data_type: str) -> Column:
    raw_value = _quoted_column(name)
    if data_type == "string":
        return raw_value
    cast_attempts = [
        raw_value.try_cast(data_type),
        *([parse_cell(raw_value, data_type)] if data_type == "bigint" else []),
    ]
    cast_error = when(
        raw_value != "",
        raise_error(concat(lit(f"{name} does not fit {data_type}: "), raw_value)),
    )
    return coalesce(*cast_attempts, cast_error).alias(name)


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")
