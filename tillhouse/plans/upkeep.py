"""Ad hoc warehouse maintenance jobs: merge corrections and rebuild the history fact tables."""

from datetime import date
from functools import partial

from pyspark.sql.functions import col

from tillhouse.functions.dates import days_between
from tillhouse.mart.retention import RETENTION_HISTORY, build_retention_history
from tillhouse.mart.sales import SALES_HISTORY, rebuild_history_days
from tillhouse.plans.daily import read_batches
from tillhouse.schemas import CALENDAR, ORDERS
from tillhouse.session import run_concurrently_by_name
from tillhouse.sources.feeds import Landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.maintenance import merge_increments


def merge_orders(
    warehouse: Warehouse, landing: Landing, start_date: date, end_date: date
) -> None:
    """Upsert the order increments for a date range by business key, including batches the daily job skipped."""
    merge_increments(
        warehouse.table(ORDERS.staging),
        read_batches(landing, ORDERS, days_between(start_date, end_date)),
    )


def rebuild_history(
    warehouse: Warehouse, start_date: date, end_date: date
) -> dict[str, int]:
    """Rebuild a date range in both history fact tables from staging and return the number of rows written per table."""
    days = days_between(start_date, end_date)
    business_date = col("business_date")
    orders_to_date = (
        warehouse.table(ORDERS.staging).read().filter(business_date <= end_date)
    )
    retention = build_retention_history(orders_to_date).filter(
        business_date >= start_date
    )
    rebuild_tasks = {
        SALES_HISTORY.name: partial(
            rebuild_history_days, warehouse, warehouse.table(CALENDAR).read(), days
        ),
        RETENTION_HISTORY.name: partial(
            warehouse.table(RETENTION_HISTORY).replace_days, retention, days
        ),
    }
    return run_concurrently_by_name(warehouse.spark, rebuild_tasks)
