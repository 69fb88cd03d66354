"""Entry points that run each report against a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    activity,
    baskets,
    customers,
    loyalty,
    prices,
    sales,
    sketches,
)
from tillhouse.schemas import (
    ACTIVITY,
    CITIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRICES,
    RESEARCH,
    TableSpec,
)
from tillhouse.sources.snapshot import (
    FIRST_DAY,
    FIRST_INCREMENT_DAY,
    LAST_FULL_DAY,
    Snapshot,
)
from tillhouse.sources.warehouse import Warehouse


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return sales totals for every combination of week, city and item."""
    return _write_and_read_back(
        sales.sales_cube(Snapshot(spark, folder).orders()), sales.SALES_CUBE
    )


def top_items_per_city(spark: SparkSession, folder: str, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` items by net revenue per city and week, with city and item names."""
    snapshot = Snapshot(spark, folder)
    return sales.top_items_per_city(
        snapshot.orders(),
        snapshot.table(CITIES.name),
        snapshot.table(ITEMS.name),
        top_n,
    )


def item_revenue_trend(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_FULL_DAY,
) -> DataFrame:
    """Return daily net revenue per item with a rolling 7-day total, running total and week-over-week change."""
    return sales.item_revenue_trend(
        Snapshot(spark, folder).orders(), start_date, end_date
    )


def item_refund_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute refund rates per item and month."""
    return sales.item_refund_rates(Snapshot(spark, folder).orders())


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund to the sale that it most likely reverses."""
    return sales.match_refunds(Snapshot(spark, folder).orders())


def research_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare spend reported by market research with actual net sales per city."""
    snapshot = Snapshot(spark, folder)
    return sales.research_vs_sales(snapshot.table(RESEARCH.name), snapshot.orders())


def payment_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipped orders whose payment does not match the list price in effect at order time."""
    snapshot = Snapshot(spark, folder)
    return prices.audit_payments(snapshot.orders(), snapshot.export(PRICES))


def price_period_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales per item and price period."""
    snapshot = Snapshot(spark, folder)
    return prices.aggregate_sales_by_price_period(
        snapshot.orders(), snapshot.export(PRICES)
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's price elasticity of demand from order quantities and list prices."""
    snapshot = Snapshot(spark, folder)
    return prices.price_elasticity(snapshot.orders(), snapshot.export(PRICES))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find item pairs that co-occur in at least two baskets, with confidence and lift."""
    return baskets.find_item_pairs(Snapshot(spark, folder).orders())


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four items bought in the same basket."""
    return baskets.find_item_bundles(Snapshot(spark, folder).orders())


def next_purchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items by PageRank over transitions between consecutive purchases."""
    return baskets.rank_next_purchases(Snapshot(spark, folder).orders())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and revenue for each weekly cohort of first-time buyers."""
    return loyalty.cohort_retention(Snapshot(spark, folder).orders())


def weekly_customer_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, won-back and lapsed buyers per week."""
    return loyalty.weekly_customer_flow(Snapshot(spark, folder).orders())


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days between repeat purchases of each item."""
    return loyalty.repurchase_intervals(Snapshot(spark, folder).orders())


def second_purchase_survival(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_FULL_DAY,
) -> DataFrame:
    """Estimate the share of buyers without a second purchase, by days since their first."""
    return loyalty.second_purchase_survival(
        Snapshot(spark, folder).orders(), start_date, end_date
    )


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by net revenue and assign ABC classes by cumulative share."""
    return customers.revenue_concentration(Snapshot(spark, folder).orders())


def customer_rfm(
    spark: SparkSession, folder: str, cutoff_date: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Score each buyer on recency, frequency and spend, using purchases before ``cutoff_date``."""
    return customers.compute_rfm_scores(Snapshot(spark, folder).orders(), cutoff_date)


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders, refunds and site activity in one row per customer."""
    snapshot = Snapshot(spark, folder)
    return customers.customer_overview(
        snapshot.orders(), snapshot.activity(), snapshot.table(CUSTOMERS.name)
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids that likely belong to the same person."""
    snapshot = Snapshot(spark, folder)
    return customers.resolve_identities(
        snapshot.orders(), snapshot.table(CUSTOMERS.name)
    )


def weekly_new_people(spark: SparkSession, folder: str) -> DataFrame:
    """Count each week's new customer ids, split into new people and those who have bought under another id."""
    identities = customer_identity_groups(spark, folder)
    return loyalty.count_weekly_new_people(Snapshot(spark, folder).orders(), identities)


def session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return site sessions with their attributed order count and revenue."""
    snapshot = Snapshot(spark, folder)
    return activity.session_conversion(snapshot.activity(), snapshot.orders())


def view_cart_order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the same-day view, cart and order conversion funnel for each item."""
    snapshot = Snapshot(spark, folder)
    return activity.build_purchase_funnel(snapshot.activity(), snapshot.orders())


def rolling_active_customers(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_FULL_DAY,
) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active customers across orders and site activity."""
    snapshot = Snapshot(spark, folder)
    return activity.rolling_active_customers(
        [snapshot.orders(), snapshot.activity()], start_date, end_date
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write a buyer sketch per week and item, then estimate distinct counts at each rollup level from the sketches."""
    buyer_sketches = sketches.build_buyer_sketches(
        Snapshot(spark, folder).export(ORDERS)
    )
    return sketches.estimate_buyers(
        _write_and_read_back(buyer_sketches, sketches.BUYER_SKETCHES)
    )


def approx_week_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Write a visitor sketch per week, then estimate the overlap of each pair of weeks from the sketches."""
    visitor_sketches = sketches.build_visitor_sketches(
        Snapshot(spark, folder).export(ACTIVITY)
    )
    return sketches.estimate_week_overlap(
        _write_and_read_back(visitor_sketches, sketches.VISITOR_SKETCHES)
    )


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payment quantiles per city and overall."""
    return sketches.estimate_payment_quantiles(Snapshot(spark, folder).orders())


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers, items and customer-item pairs that account for at least 0.1% of raw order rows."""
    return sketches.find_heavy_hitters(Snapshot(spark, folder).export(ORDERS))


def _write_and_read_back(df: DataFrame, spec: TableSpec) -> DataFrame:
    table = Warehouse.temporary(df.sparkSession).table(spec)
    table.overwrite(df)
    return table.read()
