"""Calendar dimension and date key lookup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillhouse.functions.dates import as_date, date_key, explode_date_range
from tillhouse.schemas import CALENDAR
from tillhouse.session import create_single_row_df
from tillhouse.sources.warehouse import Warehouse


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build one calendar row per date from ``start_date`` to ``end_date``."""
    return _with_date_key(
        create_single_row_df(spark).select(
            explode_date_range(start_date, end_date).alias("date_actual")
        )
    )


def build_calendar_from_orders(orders_df: DataFrame) -> DataFrame:
    """Build one calendar row per date from the earliest order to the latest, or no rows if no order has a date."""
    range_df = orders_df.agg(
        as_date(F.min("date_time")).alias("first"),
        as_date(F.max("date_time")).alias("last"),
    )
    return _with_date_key(
        range_df.select(
            explode_date_range(col("first"), col("last")).alias("date_actual")
        )
    )


def extend_calendar(warehouse: Warehouse, dates_df: DataFrame, run_date: date) -> int:
    """Append the dates missing from the calendar table and return the number of rows added."""
    return warehouse.table(CALENDAR).append_missing(
        dates_df.withColumn("added_on", lit(run_date)), ["date_actual"]
    )


def with_date_id(
    df: DataFrame, calendar_df: DataFrame, date_column: str = "sale_date"
) -> DataFrame:
    """Add the calendar's ``date_id`` for ``date_column``, or null if the date is not in the calendar.

    The calendar is deduplicated by date first, which bounds the broadcast size and prevents duplicate dates from
    causing join fan-out.
    """
    keys_df = calendar_df.groupBy(col("date_actual").alias(date_column)).agg(
        F.min("date_id").alias("date_id")
    )
    return df.join(broadcast(keys_df), date_column, "left")


def _with_date_key(dates_df: DataFrame) -> DataFrame:
    return dates_df.select(date_key("date_actual").alias("date_id"), "date_actual")
