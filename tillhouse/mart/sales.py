"""Sales fact tables: ``f_sales`` holds one business date and ``f_sales_history`` holds all dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.dates import as_date, is_on_day
from tillhouse.functions.orders import relabel_status, signed_amount
from tillhouse.mart.calendar import with_date_id
from tillhouse.schemas import MART, ORDERS, SALES, TableSpec
from tillhouse.sources.warehouse import Days, Warehouse, collect_distinct_days

SALES_HISTORY = TableSpec(
    MART,
    "f_sales_history",
    {"uniq_id": "string", **SALES.columns, "sale_date": "date"},
    partition="sale_date",
)


def build_sales_fact(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one fact row per dated order, with its date key. Refunds are marked as shipped, with a negated amount."""
    order_lines = orders.filter(isnotnull("date_time")).withColumns(
        {
            "sale_date": as_date(),
            "payment_amount": signed_amount(),
            "status": relabel_status(),
        }
    )
    return with_date_id(order_lines, calendar).select(*SALES_HISTORY.columns)


def build_daily_sales_fact(
    orders: DataFrame, calendar: DataFrame, day: date
) -> DataFrame:
    """Build the sales fact rows for one business date."""
    return build_sales_fact(orders.filter(is_on_day(day)), calendar).select(
        *SALES.columns
    )


def get_affected_dates(batch: DataFrame, day: date) -> set[date]:
    """Return the fact partition dates that staging a batch can affect: ``day`` and the batch's business dates."""
    return collect_distinct_days(
        batch.dropna(subset=["business_date"]), "business_date"
    ) | {day}


def rebuild_history_days(warehouse: Warehouse, calendar: DataFrame, days: Days) -> int:
    """Rebuild the given sales history partitions from staging. No other date is read or written in either table."""
    fact_rows = build_sales_fact(
        warehouse.table(ORDERS.staging).read_days(days), calendar
    )
    return warehouse.table(SALES_HISTORY).replace_days(fact_rows, days)


def aggregate_daily_totals(fact_rows: DataFrame, prefix: str) -> DataFrame:
    """Return the row count and net amount per ``sale_date`` as ``<prefix>_lines`` and ``<prefix>_net``."""
    return fact_rows.groupBy("sale_date").agg(
        count("*").alias(f"{prefix}_lines"),
        sum_money("payment_amount").alias(f"{prefix}_net"),
    )
