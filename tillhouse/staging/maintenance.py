"""Operations on staged logs outside the daily load: reads, upserts by key and deletes by time range."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    max_by,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.dates import in_range
from tillhouse.sources.warehouse import Table


def read_log(table: Table) -> DataFrame:
    """Read a staged log and add the ``id`` column that reports and models use to break timestamp ties.

    Staging drops the source ``id``, so a hash of the business key and load metadata is used as a surrogate.
    """
    return table.read(
        "*", xxhash64("uniq_id", "loaded_on", "file_path", "line_no").alias("id")
    )


def merge_increments(table: Table, batches_df: DataFrame) -> None:
    """Upsert cleaned batches by business key, keeping the record with the latest ``loaded_on``.

    Each stored row records its source batch, and updates to its key from that batch or earlier ones are ignored,
    which makes the merge idempotent. Null keys never match each other: each batch's null-key row is inserted
    once.
    """
    value_columns = [name for name in batches_df.columns if name != "uniq_id"]
    existing_df = table.read(
        "uniq_id",
        col("loaded_on").alias("stored_on"),
        coalesce("versions", lit(1)).alias("stored_versions"),
    )
    new_versions_df = (
        batches_df.dropna(subset=["uniq_id"])
        .join(existing_df.join(batches_df, "uniq_id", "left_semi"), "uniq_id", "left")
        .filter(isnull("stored_on") | (col("loaded_on") > col("stored_on")))
    )
    updates_df = new_versions_df.groupBy("uniq_id").agg(
        max_by(struct(*value_columns), "loaded_on").alias("latest"),
        (count("*") + zeroifnull(F.max("stored_versions"))).alias("versions"),
    )
    table.upsert(updates_df.select("uniq_id", "latest.*", "versions"), "uniq_id")
    table.append_missing(
        batches_df.filter(isnull("uniq_id")), ["loaded_on"], among=isnull("uniq_id")
    )


def delete_range(table: Table, start: date | datetime, end: date | datetime) -> None:
    """Delete a log's rows from ``start`` to ``end``, inclusive. Rows with a null date are kept.

    A date bound covers the whole day, while a datetime bound is exact. Fully covered partitions are dropped without
    being read; only partitions containing a datetime bound are rewritten.
    """
    start_date = _as_date(start)
    end_date = _as_date(end)
    days = {
        day for day in table.days() if day is not None and start_date <= day <= end_date
    }
    boundary_days = days & {
        _as_date(bound) for bound in (start, end) if isinstance(bound, datetime)
    }
    if boundary_days:
        table.replace_days(
            table.read_days(boundary_days).filter(~in_range(start, end)), boundary_days
        )
    table.drop_days(days - boundary_days)


def daily_volumes(table: Table) -> DataFrame:
    """Return the row count and distinct customer count for each business date in a staged log."""
    return (
        table.read()
        .groupBy(lit(table.spec.name).alias("table_name"), "business_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def _as_date(bound: date | datetime) -> date:
    return bound.date() if isinstance(bound, datetime) else bound
