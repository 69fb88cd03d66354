"""Reconcile row counts and amounts across source files, feeds, staging and fact tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.aggregates import to_money, sum_money, only_if
from tillhouse.functions.dates import as_date, is_on_day
from tillhouse.functions.orders import is_refund, signed_amount
from tillhouse.mart.calendar import with_date_id
from tillhouse.mart.retention import aggregate_pair_history
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import ORDERS
from tillhouse.sources.shop_files import (
    ParsedFiles,
    extract_date_from_file_name,
    extract_shop_from_path,
)


def reconcile_days(
    raw_df: DataFrame, orders: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return raw, staged and dropped row counts per day, with the amounts that feed the sales fact table."""
    is_staged = col("staged")
    combined_df = union_by_name(
        [
            raw_df.select("date_time", lit(False).alias("staged")),
            orders.withColumn("staged", lit(True)),
        ]
    )
    daily_totals = combined_df.groupBy(as_date().alias("sale_date")).agg(
        count_if(~is_staged).alias("raw_rows"),
        count_if(is_staged).alias("staged_rows"),
        (count_if(~is_staged) - count_if(is_staged)).alias("dropped_rows"),
        count_if(is_staged & (isnull("customer_id") | isnull("item_id"))).alias(
            "unkeyed_rows"
        ),
        sum_money(only_if(~is_refund(), "payment_amount")).alias("gross_amount"),
        sum_money(only_if(is_refund(), "payment_amount")).alias("refund_amount"),
        sum_money(signed_amount()).alias("net_amount"),
    )
    return with_date_id(daily_totals, calendar).select(
        *daily_totals.columns, isnotnull("date_id").alias("in_calendar")
    )


def diff_day(orders: DataFrame, batch: DataFrame, day: date) -> DataFrame:
    """Return the keys that overwriting ``day`` with the batch would add, remove or change, with old and new net amounts."""

    def select_diff_columns(df: DataFrame, label: str) -> DataFrame:
        content = struct(*(name for name in ORDERS.columns if name != "uniq_id"))
        keyed_df = df.filter(isnotnull("uniq_id"))
        return keyed_df.select(
            "uniq_id", content.alias(label), signed_amount().alias(f"{label}_net")
        )

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        select_diff_columns(orders.filter(is_on_day(day)), "old")
        .join(select_diff_columns(batch, "new"), "uniq_id", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("uniq_id", change_type.alias("change_type"), "old_net", "new_net")
    )


def reconcile_files(files: ParsedFiles) -> DataFrame:
    """Count a log's total, rejected, duplicate and retained records per shop and file date.

    ``misdated`` counts retained records whose event date differs from the file date.
    """
    dfs_by_status = {
        "rejected": files.rejected(),
        "accepted": files.accepted(),
        "kept": files.unique(),
    }
    records = union_by_name(
        df.withColumn("fate", lit(status)) for status, df in dfs_by_status.items()
    )
    is_rejected, is_accepted, is_retained = (
        col("fate") == status for status in dfs_by_status
    )
    return records.groupBy(
        extract_shop_from_path().alias("shop"),
        extract_date_from_file_name().alias("business_date"),
    ).agg(
        count_if(is_rejected | is_accepted).alias("records"),
        count_if(is_rejected).alias("rejected"),
        (count_if(is_accepted) - count_if(is_retained)).alias("repeated"),
        count_if(is_retained).alias("kept"),
        count_if(is_retained & (as_date() != extract_date_from_file_name())).alias(
            "misdated"
        ),
    )


def reconcile_retention(orders: DataFrame, day: date) -> DataFrame:
    """Reconcile net sales with new and returning revenue in the retention fact table for each item sold on ``day``.

    The two differ by design, so each adjustment is reported separately. ``unattributed`` subtracts sales to unknown
    customers and to those who are neither new nor returning. ``history_effect`` adds the effect of multiplying by
    each customer's order history, and ``equal_totals_effect`` subtracts totals duplicated across customers.
    ``later_orders_effect`` subtracts the remainder when a later order excludes the item from the fact table.
    """
    has_customer = isnotnull("customer_id")
    pair_history = aggregate_pair_history(orders.filter(isnotnull("item_id")), day)
    is_returning = when(
        has_customer & (col("order_count") > 0), col("order_count") > 1
    ).alias("returning")
    totals = pair_history.groupBy("item_id", is_returning, "total_payment").agg(
        F.sum("day_net").alias("net"),
        F.sum("total_payment").alias("multiplied"),
        bool_or(has_customer & ~is_on_day(day, "order_date")).alias("ordered_later"),
    )

    is_attributed = isnotnull("returning")
    net_sales = sum_money("net")
    attributed_sales = sum_money(only_if(is_attributed, "net"))
    weighted_total = sum_money(only_if(is_attributed, "multiplied"))
    distinct_total = sum_money(only_if(is_attributed, "total_payment"))
    retention_revenue = when(bool_or("ordered_later"), 0).otherwise(distinct_total)
    return totals.groupBy("item_id").agg(
        net_sales.alias("net_sales"),
        to_money(attributed_sales - net_sales).alias("unattributed"),
        to_money(weighted_total - attributed_sales).alias("history_effect"),
        to_money(distinct_total - weighted_total).alias("equal_totals_effect"),
        to_money(retention_revenue - distinct_total).alias("later_orders_effect"),
        to_money(retention_revenue).alias("retention_revenue"),
    )
