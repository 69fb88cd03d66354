"""Dimension and fact jobs, replayed from a snapshot folder in a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnotnull, lit

from tillhouse.functions.aggregates import sum_counts, sum_money
from tillhouse.functions.dates import date_literals
from tillhouse.mart import calendar, customers, retention, sales
from tillhouse.mart.dimensions import CITY, CUSTOMER, ITEM, Dimension, extend_dimension
from tillhouse.operators.joins import find_orphan_rows, union_by_name
from tillhouse.schemas import (
    CALENDAR,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRICES,
    RETENTION,
    SALES,
)
from tillhouse.scratch import materialize
from tillhouse.session import create_single_row_df
from tillhouse.sources.snapshot import FIRST_INCREMENT_DAY, LAST_FULL_DAY, Snapshot
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.cleaning import clean_delivery
from tillhouse.staging.increments import replace_day


def dim_city_extend(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Insert new cities from orders and return the city dimension, with inserted rows flagged ``is_new``."""
    return _extend_and_read_dimension(Snapshot(spark, folder), CITY, day)


def dim_item_extend(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Insert new items from orders and return the item dimension. Duplicate ids are written to a separate table."""
    return _extend_and_read_dimension(Snapshot(spark, folder), ITEM, day)


def dim_customer_extend(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Insert new customers from orders, each with their maximum city id, and return the customer dimension."""
    return _extend_and_read_dimension(Snapshot(spark, folder), CUSTOMER, day)


def dim_calendar_extend(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Extend the calendar to cover the date range of the raw orders and return the inserted rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(tables=[CALENDAR])
    calendar.extend_calendar(
        warehouse, calendar.build_calendar_from_orders(snapshot.export(ORDERS)), day
    )
    return (
        warehouse.table(CALENDAR).read().filter(isnotnull("added_on")).drop("added_on")
    )


def dim_customer_upsert(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Upsert each customer from their latest order and return the dimension with each row's upsert outcome."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(tables=[CUSTOMERS])
    outcomes = customers.upsert_customers(warehouse, snapshot.orders(), day)
    customer_dim = warehouse.table(CUSTOMERS).read(*CUSTOMER.columns)
    return customer_dim.join(outcomes, "customer_id", "left").fillna(
        {"outcome": "kept"}
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the version history of each customer's name and city."""
    table = Warehouse.temporary(spark).table(customers.CUSTOMER_HISTORY)
    table.overwrite(customers.build_customer_history(Snapshot(spark, folder).orders()))
    return table.read()


def fact_sales_day(
    spark: SparkSession, folder: str, day: date = LAST_FULL_DAY
) -> DataFrame:
    """Overwrite the sales fact table with one day's order lines and return its contents."""
    snapshot = Snapshot(spark, folder)
    table = Warehouse.temporary(spark).table(SALES)
    table.overwrite(
        sales.build_daily_sales_fact(
            snapshot.orders_on(day), snapshot.table(CALENDAR.name), day
        )
    )
    return table.read()


def fact_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the sales fact for all dates."""
    snapshot = Snapshot(spark, folder)
    table = Warehouse.temporary(spark).table(sales.SALES_HISTORY)
    table.append(
        sales.build_sales_fact(snapshot.orders(), snapshot.table(CALENDAR.name))
    )
    return table.read("uniq_id", "sale_date", *SALES.columns)


def fact_history_refresh(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Stage one increment, rebuild only the affected fact partitions and return their totals before and after."""
    snapshot = Snapshot(spark, folder)
    calendar_dim = snapshot.table(CALENDAR.name)
    warehouse = snapshot.restore([ORDERS])
    staging = warehouse.table(ORDERS.staging)
    history = warehouse.table(sales.SALES_HISTORY)
    history.append(sales.build_sales_fact(staging.read(), calendar_dim))

    batch = materialize(clean_delivery(ORDERS, snapshot.increment(ORDERS, day), day))
    affected_dates = sales.get_affected_dates(batch, day)
    old_totals = materialize(
        sales.aggregate_daily_totals(history.read_days(affected_dates), "old")
    )
    replace_day(staging, batch, day)
    sales.rebuild_history_days(warehouse, calendar_dim, affected_dates)

    dates = create_single_row_df(spark).select(
        explode(array(*date_literals(affected_dates))).alias("sale_date")
    )
    return (
        union_by_name(
            [
                dates,
                old_totals,
                sales.aggregate_daily_totals(history.read_days(affected_dates), "new"),
            ]
        )
        .groupBy("sale_date")
        .agg(
            *(sum_counts(name).alias(name) for name in ("old_lines", "new_lines")),
            *(sum_money(name).alias(name) for name in ("old_net", "new_net")),
        )
    )


def customer_item_summary(
    spark: SparkSession, folder: str, day: date = LAST_FULL_DAY
) -> DataFrame:
    """Summarize the order history of each customer-item pair with an order on the business date."""
    return retention.summarize_customer_items(
        Snapshot(spark, folder).orders_of_pairs(day), day
    )


def fact_customer_retention(
    spark: SparkSession, folder: str, day: date = LAST_FULL_DAY
) -> DataFrame:
    """Recreate the retention fact table for one business date and return its contents."""
    table = Warehouse.temporary(spark).table(RETENTION).reset()
    table.overwrite(
        retention.build_customer_retention(
            Snapshot(spark, folder).orders_of_pairs(day), day
        )
    )
    return table.read()


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and revenue of new, returning and refunded customers per ISO week and item."""
    return retention.build_weekly_retention(Snapshot(spark, folder).orders())


def retention_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the retention fact for all historical dates."""
    table = Warehouse.temporary(spark).table(retention.RETENTION_HISTORY)
    table.overwrite(retention.build_retention_history(Snapshot(spark, folder).orders()))
    return table.read("business_date", *RETENTION.columns)


def cascade_item_delete(
    spark: SparkSession, folder: str, day: date = LAST_FULL_DAY
) -> DataFrame:
    """Delete items without a list price, cascade to their retention rows and return the ids left in each table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(tables=[ITEMS])
    extend_dimension(warehouse, ITEM, snapshot.orders().dropna(subset=["item_id"]), day)
    retention.store_retention(
        warehouse,
        materialize(
            retention.build_customer_retention(snapshot.orders_of_pairs(day), day)
        ),
    )

    retention.delete_items(
        warehouse,
        find_orphan_rows(
            warehouse.table(ITEMS).read(), snapshot.export(PRICES), "item_id"
        ),
    )
    return union_by_name(
        warehouse.table(spec).read(lit(spec.name).alias("table_name"), "item_id")
        for spec in (ITEMS, RETENTION)
    ).distinct()


def _extend_and_read_dimension(
    snapshot: Snapshot, dimension: Dimension, day: date
) -> DataFrame:
    warehouse = snapshot.restore(tables=[dimension.spec])
    extend_dimension(warehouse, dimension, snapshot.orders(), day)
    return warehouse.table(dimension.spec).read(
        *dimension.columns, isnotnull("added_on").alias("is_new")
    )
