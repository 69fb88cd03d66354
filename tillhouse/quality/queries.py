"""Data quality checks and audits run against a snapshot folder."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import days_between
from tillhouse.mart.dimensions import ORDER_DIMENSIONS
from tillhouse.operators.joins import union_by_name
from tillhouse.quality import audit, checks, profiling, reconciliation
from tillhouse.schemas import AUDIT, CALENDAR, DAILY_FEEDS, LOGS, ORDERS
from tillhouse.sources.shop_files import parse_files
from tillhouse.sources.snapshot import (
    FIRST_DAY,
    FIRST_INCREMENT_DAY,
    LAST_FULL_DAY,
    LAST_FULL_INCREMENT_DAY,
    Snapshot,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.cleaning import deduplicate_by_key


def check_feeds_present(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_INCREMENT_DAY,
    end_date: date = LAST_FULL_INCREMENT_DAY,
) -> DataFrame:
    """Log and return, for every shop and day, whether the order, activity and research files arrived."""
    lines = Snapshot(spark, folder).shop_lines()
    return _log_check_results(
        checks.check_feeds_present(
            lines, DAILY_FEEDS, days_between(start_date, end_date)
        )
    )


def check_metrics_truthy(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_INCREMENT_DAY,
    end_date: date = LAST_FULL_INCREMENT_DAY + timedelta(days=1),
) -> DataFrame:
    """Log and return the results of four sanity checks on each day's order batch."""
    results = checks.check_order_batches(
        Snapshot(spark, folder).increments(ORDERS), start_date, end_date
    )
    return _log_check_results(
        results.withColumn("table_name", lit(ORDERS.increment_name))
    ).drop("table_name")


def daily_customer_count_check(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY + timedelta(weeks=1),
    end_date: date = FIRST_INCREMENT_DAY,
) -> DataFrame:
    """Log and return the results of the week-on-week distinct customer check for each day and log table."""
    snapshot = Snapshot(spark, folder)
    results = union_by_name(
        checks.check_customers_week_on_week(
            snapshot.log(log), log.name, start_date, end_date
        )
        for log in LOGS
    )
    return _log_check_results(results).drop("dq_check_name")


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Import valid check results into the audit table and return those that violate its constraints."""
    return audit.import_outcomes(
        Warehouse.temporary(spark), Snapshot(spark, folder).table(AUDIT.name)
    )


def failed_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed checks in the audit log."""
    return audit.failed_checks(Snapshot(spark, folder).table(AUDIT.name))


def check_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each check's failure streaks with their length and recovery date."""
    return audit.find_failure_streaks(Snapshot(spark, folder).table(AUDIT.name))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return city, item and customer IDs in orders that are missing from the dimension tables."""
    snapshot = Snapshot(spark, folder)
    dimension_keys = {
        dim.spec.name: snapshot.table(dim.spec.name).select(dim.key)
        for dim in ORDER_DIMENSIONS
    }
    return profiling.orphan_keys(snapshot.orders(), dimension_keys)


def order_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, blanks and lengths for every column of the raw order feed."""
    return profiling.profile_columns(Snapshot(spark, folder).export(ORDERS))


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate order keys and what deduplicating to the first record discards."""
    return profiling.profile_duplicate_keys(Snapshot(spark, folder).export(ORDERS))


def dimension_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return IDs with conflicting names in orders, which would create duplicate dimension keys."""
    return profiling.find_name_conflicts(Snapshot(spark, folder).orders())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of arrival lag in days for each order and activity increment."""
    snapshot = Snapshot(spark, folder)
    return union_by_name(
        profiling.profile_arrival_lags(
            deduplicate_by_key(snapshot.increments(log), "business_date"),
            log.increment_name,
        )
        for log in LOGS
    )


def increment_day_diff(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Return the orders that a day's increment would add, remove or change in staging."""
    snapshot = Snapshot(spark, folder)
    return reconciliation.diff_day(
        snapshot.orders_on(day),
        deduplicate_by_key(snapshot.increment(ORDERS, day)),
        day,
    )


def daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily row counts and amounts from the raw order feed to the sales fact table."""
    snapshot = Snapshot(spark, folder)
    return reconciliation.reconcile_days(
        snapshot.export(ORDERS), snapshot.orders(), snapshot.table(CALENDAR.name)
    )


def shop_order_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile order file record counts per shop and day."""
    return reconciliation.reconcile_files(
        parse_files(Snapshot(spark, folder).shop_lines(), ORDERS)
    )


def retention_reconciliation(
    spark: SparkSession, folder: str, day: date = LAST_FULL_DAY
) -> DataFrame:
    """Reconcile each item's net sales for the day with its revenue in the retention fact table."""
    return reconciliation.reconcile_retention(
        Snapshot(spark, folder).orders_of_pairs(day), day
    )


def _log_check_results(results: DataFrame) -> DataFrame:
    return audit.log_checks(
        Warehouse.temporary(results.sparkSession), results, col("business_date")
    )
