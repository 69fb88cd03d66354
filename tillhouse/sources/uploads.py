"""Ingest order files exported by outlets' own tools. Each has its own header and is accepted or rejected in full."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.csv_text import (
    LENIENT_FIELD_PATTERN,
    unquote_fields,
    split_fields,
    unquote,
)
from tillhouse.functions.dates import as_date
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ranking import keep_first
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.schemas import ORDERS, STAGING, TableSpec
from tillhouse.scratch import materialize_as_table
from tillhouse.sources.csv_records import RECORD_POSITION_COLUMNS, assemble_records
from tillhouse.sources.shop_files import get_column_positions, with_typed_columns
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FILE_COLUMNS = {"delivery_id": "bigint", "file_path": "string"}
UPLOADED_ORDERS = TableSpec(
    STAGING,
    "uploaded_orders",
    {**FILE_COLUMNS, "record_id": "bigint", **ORDERS.columns, "business_date": "date"},
    partition="business_date",
)
REJECTED_UPLOADS = TableSpec(
    STAGING, "refused_uploads", {**FILE_COLUMNS, "reason": "string"}
)
RECORD_KEY = (*FILE_COLUMNS, "record_id")

_SPLIT_BITS = 16


@dataclass(frozen=True)
class ValidatedUploads:
    """Orders from accepted files, deduplicated by key within each file, and the first error of each rejected file."""

    accepted: DataFrame
    refused: DataFrame


def validate_upload_lines(lines_df: DataFrame) -> ValidatedUploads:
    """Validate uploaded files from a DataFrame with one row per line."""
    file_key = struct(*FILE_COLUMNS).alias("_part")
    split_id = shiftright("line_no", _SPLIT_BITS).alias("_split")
    indexed_df = lines_df.select(
        file_key,
        split_id,
        col("line_no").alias("_row"),
        col("line_text").alias("value"),
    )
    return validate_uploads(
        assemble_records(indexed_df), lines_df.select(*FILE_COLUMNS)
    )


def validate_uploads(records_df: DataFrame, files_df: DataFrame) -> ValidatedUploads:
    """Validate the CSV records of each file in ``files_df``.

    The ``_part`` column of ``records_df`` must be a struct of ``FILE_COLUMNS``. Columns are matched by exact name,
    using the first occurrence of a duplicate name, and missing trailing fields are null. A file is rejected if it has
    no header or if any record has malformed quoting, extra fields or an invalid value. Accepted files are deduplicated
    to the first record per ``uniq_id``, treating nulls as one key. Files without that column keep all their records.
    """
    fields = col("fields")
    records_df = records_df.withColumn(
        "fields", split_fields(col("value"), LENIENT_FIELD_PATTERN)
    )
    records_df = materialize_as_table(records_df.drop("value"))
    header_names = coalesce(
        transform(F.max(when(col("is_header"), fields)), unquote), array(lit(""))
    )
    with_header_df = with_group_aggregates(
        records_df,
        ["_part"],
        names=header_names,
        places=get_column_positions(lit(list(ORDERS.columns)), header_names),
    )
    cells = unquote_fields(
        when(col("is_header"), F.slice(fields, 1, 0)).otherwise(fields)
    )
    typed_df = with_typed_columns(with_header_df.withColumn("cells", cells), ORDERS)
    has_key = array_contains("names", "uniq_id").alias("keyed")
    typed_df = materialize_as_table(
        typed_df.select(
            *RECORD_POSITION_COLUMNS, *ORDERS.columns, "reason", "is_header", has_key
        )
    )

    first_error = F.min(
        when(isnotnull("reason"), struct(*RECORD_POSITION_COLUMNS[1:], "reason"))
    )["reason"]
    file_results = union_by_name(
        [
            typed_df.select("_part.*", *RECORD_POSITION_COLUMNS[1:], "reason"),
            files_df.distinct(),
        ]
    ).groupBy(*FILE_COLUMNS)
    file_results = file_results.agg(
        when(count("_row") == 0, "no header").otherwise(first_error).alias("reason")
    )

    valid_df = with_group_aggregates(
        typed_df, ["_part"], faults=count("reason")
    ).filter("faults = 0 AND NOT is_header")
    valid_df = valid_df.withColumn("record_id", xxhash64(*RECORD_POSITION_COLUMNS[1:]))
    valid_df = valid_df.withColumn("apart", when(~col("keyed"), col("record_id")))
    deduplicated_df = keep_first(
        valid_df, ["_part", "uniq_id", "apart"], RECORD_POSITION_COLUMNS[1:]
    )
    accepted_df = deduplicated_df.select(
        "_part.*", "record_id", *ORDERS.columns, as_date().alias("business_date")
    )
    return ValidatedUploads(accepted_df, file_results.filter(isnotnull("reason")))


def store_uploads(warehouse: Warehouse, uploads: ValidatedUploads) -> int:
    """Idempotently stage accepted files and record rejected ones. Return the number of orders staged."""
    store_rejected_uploads(warehouse, uploads)
    return warehouse.table(UPLOADED_ORDERS).append_missing(
        materialize_as_table(uploads.accepted), RECORD_KEY
    )


def store_rejected_uploads(warehouse: Warehouse, uploads: ValidatedUploads) -> None:
    """Record each rejected delivery with its reason, skipping those already recorded."""
    table = warehouse.table(REJECTED_UPLOADS)
    if rejected_count := table.append_missing(
        materialize_as_table(uploads.refused), list(FILE_COLUMNS)
    ):
        logger.warning(
            "Refused %d files; %s has the reasons", rejected_count, table.name
        )
