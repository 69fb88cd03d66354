"""Clean raw feed deliveries and conform them to their staging table schemas."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct

from tillhouse.functions.dates import as_date
from tillhouse.operators.ranking import flag_groups, keep_first
from tillhouse.schemas import Feed
from tillhouse.scratch import materialize_as_table
from tillhouse.sources.csv_records import RECORD_POSITION_COLUMNS

FILE_ORDER_COLUMNS = ("id", *RECORD_POSITION_COLUMNS)


def clean_delivery(
    feed: Feed, df: DataFrame, loaded_on: date | None = None
) -> DataFrame:
    """Clean one delivery: a full export, or the increment for the business date ``loaded_on``.

    Deduplicate by business key, drop the source row id and add missing columns with their defaults. Existing values
    are not modified.
    """
    return with_load_dates(
        feed,
        with_defaults(feed, deduplicate_by_key(df)).drop(*FILE_ORDER_COLUMNS),
        loaded_on,
    )


def clean_with_duplicate_counts(feed: Feed, df: DataFrame, count_col: str) -> DataFrame:
    """Clean a full export like ``clean_delivery``, adding the number of source rows per output row as ``count_col``.

    The input is materialized once in columnar format. Only rows with potentially duplicate keys are shuffled.
    """
    if "uniq_id" in df.columns:
        value_columns = [name for name in df.columns if name != "uniq_id"]
        first_record = min_by(
            struct(*value_columns), struct(*_get_file_order_columns(df))
        )
        df = flag_groups(
            materialize_as_table(df, "zstd"), ["uniq_id"], count("*") > 1, "_repeated"
        )
        deduplicated_df = (
            df.filter("_repeated")
            .groupBy("uniq_id")
            .agg(first_record.alias("first"), count("*").alias(count_col))
        )
        unique_df = df.filter("NOT _repeated").select(
            "uniq_id", *value_columns, lit(1).alias(count_col)
        )
        df = deduplicated_df.select("uniq_id", "first.*", count_col).union(unique_df)
    else:
        df = df.withColumn(count_col, lit(1))
    return with_load_dates(
        feed, with_defaults(feed, df).drop(*FILE_ORDER_COLUMNS), None
    )


def clean_batches(feed: Feed, increments_df: DataFrame) -> DataFrame:
    """Clean multiple increments independently in one pass. ``business_date`` identifies each row's source file."""
    df = with_defaults(feed, deduplicate_by_key(increments_df, "business_date")).drop(
        *FILE_ORDER_COLUMNS
    )
    return with_load_dates(feed, df, col("business_date"))


def deduplicate_by_key(df: DataFrame, *group_columns: str) -> DataFrame:
    """Keep the first row per ``uniq_id`` in file order, within each group defined by ``group_columns``.

    Null keys are treated as one key. A DataFrame without a ``uniq_id`` column is returned unchanged.
    """
    if "uniq_id" not in df.columns:
        return df
    return keep_first(df, [*group_columns, "uniq_id"], _get_file_order_columns(df))


def _get_file_order_columns(df: DataFrame) -> list[str]:
    if order_columns := [name for name in FILE_ORDER_COLUMNS if name in df.columns]:
        return order_columns
    raise ValueError("Rows with a uniq_id need an id to tell which of them came first")


def with_defaults(feed: Feed, df: DataFrame) -> DataFrame:
    """Add declared columns missing from ``df``, set to the feed's default or null. Existing nulls are not filled."""
    missing_columns = {
        name: dtype for name, dtype in feed.columns.items() if name not in df.columns
    }
    return df.withColumns(
        {
            name: lit(feed.defaults.get(name)).cast(dtype)
            for name, dtype in missing_columns.items()
        }
    )


def with_load_dates(
    feed: Feed, df: DataFrame, loaded_on: date | Column | None
) -> DataFrame:
    """Add ``loaded_on`` and, for daily feeds, the ``business_date`` partition column.

    Logs are partitioned by event date and other daily feeds by load date.
    """
    df = df.withColumn("loaded_on", lit(loaded_on).cast("date"))
    if not feed.daily:
        return df
    return df.withColumn(
        "business_date", as_date() if feed.is_log else col("loaded_on")
    )
