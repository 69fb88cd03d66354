"""Stage shop files for feeds with no declared schema by inferring column types from the data."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tillhouse.functions.csv_text import deduplicate_column_names
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.schemas import STAGING, Feed, TableSpec
from tillhouse.scratch import materialize_as_table
from tillhouse.sources import shop_files
from tillhouse.sources.warehouse import Table, Warehouse

MAX_COLUMNS = 1_000
INFERRED_TYPES = ("bigint", "double", "string")
LINE_COLUMNS = {"file_path": "string", "line_no": "bigint"}


@dataclass(frozen=True)
class InferredLoadResult:
    """A feed's staging table, the number of rows written, and the mapping from header names to table columns."""

    feed: Feed
    table: Table
    rows_written: int
    stored_as: dict[str, str]

    def cells(self) -> DataFrame:
        """Unpivot the table to one row per non-null cell, with the value in the matching ``<type>_value`` column."""
        staged_df = self.table.read()
        column_types = dict(staged_df.dtypes)

        def build_cell_struct(header_name: str | None, column: str | None) -> Column:
            values = {
                dtype: col(column) if column_types.get(column) == dtype else lit(None)
                for dtype in INFERRED_TYPES
            }
            typed_values = (
                value.cast(dtype).alias(f"{dtype}_value")
                for dtype, value in values.items()
            )
            return struct(
                lit(header_name).cast("string").alias("column_name"), *typed_values
            )

        # An all-null placeholder defines the array's element type even if no file names a column.
        cells = array(
            build_cell_struct(None, None),
            *(
                build_cell_struct(name, column)
                for name, column in self.stored_as.items()
            ),
        )
        unpivoted_df = staged_df.select(
            lit(self.feed.name).alias("feed"), *LINE_COLUMNS, inline(cells)
        )
        return unpivoted_df.dropna(
            how="all", subset=[f"{dtype}_value" for dtype in INFERRED_TYPES]
        )


def stage_inferred(
    warehouse: Warehouse, lines: DataFrame, feed: Feed
) -> InferredLoadResult:
    """Append a feed's well-formed records to ``<feed>_inferred``, creating the table with the inferred schema.

    Only the name is taken from the feed's declaration. ``id`` and unnamed columns are dropped, and invalid characters
    in column names are replaced with underscores.
    """
    with_header_df = materialize_as_table(
        shop_files.with_header(lines.filter(shop_files.is_feed_file(feed))).drop(
            "line_text"
        )
    )
    profile_df = shop_files.profile_columns(with_header_df).filter(
        ~col("column_name").isin("", "id")
    )
    column_types = {
        row.column_name: row.inferred_type
        for row in profile_df.orderBy("column_name").take(MAX_COLUMNS + 1)
    }
    if len(column_types) > MAX_COLUMNS:
        raise ConstraintViolation(
            f"The files of {feed.name} name more than {MAX_COLUMNS} columns"
        )
    sanitized_names = [
        re.sub(r"\W", "_", name, flags=re.ASCII) for name in column_types
    ]
    column_mapping = dict(
        zip(
            column_types,
            deduplicate_column_names([*LINE_COLUMNS, *sanitized_names])[
                len(LINE_COLUMNS) :
            ],
        )
    )
    columns = {column_mapping[name]: dtype for name, dtype in column_types.items()}
    table = warehouse.table(
        TableSpec(STAGING, f"{feed.name}_inferred", {**LINE_COLUMNS, **columns})
    )

    typed_values = (
        shop_files.cell_named(lit(name)).cast(dtype).alias(column_mapping[name])
        for name, dtype in column_types.items()
    )
    rows_written = table.append(
        with_header_df.filter(shop_files.is_well_formed_record()).select(
            *LINE_COLUMNS, *typed_values
        )
    )
    return InferredLoadResult(feed, table, rows_written, column_mapping)
