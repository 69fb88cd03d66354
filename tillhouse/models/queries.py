"""Model training and scoring jobs that run on a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import customers, demand, recommendations, refunds
from tillhouse.sources.snapshot import FIRST_INCREMENT_DAY, Snapshot

# These cutoffs leave enough holdout days in the snapshot to evaluate predictions.
CUSTOMER_CUTOFF = date(2024, 12, 30)
DEMAND_CUTOFF = date(2025, 1, 13)


def churn_prediction(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the four weeks starting at the cutoff."""
    snapshot = Snapshot(spark, folder)
    return customers.predict_churn(snapshot.orders(), snapshot.activity(), cutoff)


def customer_value_forecast(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Forecast each customer's spend in the four weeks starting at the cutoff."""
    return customers.forecast_value(Snapshot(spark, folder).orders(), cutoff)


def customer_segments(
    spark: SparkSession, folder: str, day: date = FIRST_INCREMENT_DAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return customers.segment_customers(Snapshot(spark, folder).orders(), day)


def refund_risk(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Predict the refund probability of each purchase in the two weeks starting at the cutoff."""
    return refunds.score_refund_risk(Snapshot(spark, folder).orders(), cutoff)


def item_recommendations(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Recommend ten items per customer, excluding items they purchased before the cutoff."""
    return recommendations.recommend_items(Snapshot(spark, folder).orders(), cutoff)


def item_demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Forecast each item's daily units for the week starting at the cutoff."""
    return demand.forecast_demand(Snapshot(spark, folder).orders(), cutoff)
