"""Customer churn prediction, spend forecasting and segmentation.

The churn and spend models are trained on features as of one horizon before the cutoff, with labels from the horizon
that follows. Customers are then scored on their features as of the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    date_diff,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.aggregates import sum_money, only_if
from tillhouse.functions.dates import as_date
from tillhouse.functions.orders import is_purchase
from tillhouse.models.fitting import (
    Features,
    to_feature_vector,
    fit_logistic_regression,
    fit_ridge_regression,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.scratch import materialize

HORIZON_DAYS = 28
SEGMENTS = 5
SEGMENT_SEED = 17
SEGMENT_ITERATIONS = 60
SEGMENT_TOLERANCE = 0.005


def predict_churn(orders: DataFrame, activity: DataFrame, cutoff: date) -> DataFrame:
    """Return each existing buyer's churn probability and label (no purchase in the horizon starting at the cutoff)."""
    customers = _build_customer_snapshots(orders, activity, cutoff)
    churned = col("later_days") == 0
    features = {
        **_purchase_features(),
        "silence": log1p("days_since_seen"),
        "recent_visits": log1p("recent_seen_days"),
    }
    probability = fit_logistic_regression(
        customers.filter(col("as_of") < cutoff), features, churned
    )
    return customers.filter(col("as_of") == cutoff).select(
        "customer_id", churned.alias("churned"), probability.alias("churn_probability")
    )


def forecast_value(orders: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each existing buyer's spend in the horizon starting at the cutoff, alongside previous and actual spend.

    The target is log-transformed, so the model predicts a typical amount and is robust to a few very large accounts.
    """
    customers = _build_customer_snapshots(orders, None, cutoff)
    log_spend = fit_ridge_regression(
        customers.filter(col("as_of") < cutoff),
        _purchase_features(),
        log1p("actual_spend"),
    )
    return customers.filter(col("as_of") == cutoff).select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        expm1(greatest(log_spend, lit(0.0))).alias("predicted_spend"),
    )


def segment_customers(
    orders: DataFrame, day: date, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster customers who bought before ``day`` using k-means on standardized log recency, frequency and spend."""
    customers = materialize(compute_rfm_metrics(orders, day, _positive_payment()))
    log_features = {
        name: log1p(name) for name in ("recency_days", "frequency", "spend")
    }
    stats = customers.agg(
        *(
            struct(avg(value), stddev_pop(value)).alias(name)
            for name, value in log_features.items()
        )
    ).first()
    scaled_features = {
        name: (log_features[name] - mean) / std
        for name, (mean, std) in stats.asDict().items()
        if std
    }
    if not scaled_features:
        return customers.withColumn("segment", lit(0))

    training_set = customers.withColumn("features", to_feature_vector(scaled_features))
    kmeans = KMeans(
        k=num_segments,
        seed=SEGMENT_SEED,
        maxIter=SEGMENT_ITERATIONS,
        tol=SEGMENT_TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(training_set).transform(training_set).drop("features")


def _build_customer_snapshots(
    orders: DataFrame, activity: DataFrame | None, cutoff: date
) -> DataFrame:
    """Aggregate daily activity into each buyer's features and outcomes ``as_of`` the cutoff and one horizon earlier."""
    bought = col("bought")
    event_sources = [
        orders.filter(is_purchase()).withColumns(
            {"bought": lit(True), "paid": _positive_payment()}
        )
    ]
    if activity is not None:
        event_sources.append(
            activity.select(
                "customer_id", "date_time", lit(False).alias("bought")
            ).dropna()
        )
    daily_activity = (
        union_by_name(event_sources)
        .groupBy("customer_id", as_date().alias("day"))
        .agg(bool_or(bought).alias("bought"), F.sum("paid").alias("paid"))
        .withColumn("as_of", explode(lit([cutoff - timedelta(HORIZON_DAYS), cutoff])))
        .withColumn("age", date_diff("as_of", "day"))
    )
    age = col("age")
    is_past = age > 0
    is_recent = age.between(1, HORIZON_DAYS)
    in_horizon = age.between(1 - HORIZON_DAYS, 0)
    snapshots = daily_activity.groupBy("customer_id", "as_of").agg(
        count_if(bought & is_past).alias("past_days"),
        count_if(bought & is_recent).alias("recent_days"),
        F.min(only_if(bought & is_past, "age")).alias("days_since_purchase"),
        F.max(only_if(bought & is_past, "age")).alias("tenure_days"),
        F.min(only_if(is_past, "age")).alias("days_since_seen"),
        count_if(is_recent).alias("recent_seen_days"),
        sum_money(only_if(is_past, "paid")).alias("past_spend"),
        sum_money(only_if(is_recent, "paid")).alias("previous_spend"),
        count_if(bought & in_horizon).alias("later_days"),
        sum_money(only_if(in_horizon, "paid")).alias("actual_spend"),
    )
    return materialize(snapshots.filter(col("past_days") > 0))


def _purchase_features() -> Features:
    """Return rate and recency features. Lifetime totals are avoided because they drift between training and scoring."""
    return {
        "recency": log1p("days_since_purchase"),
        "recent_frequency": log1p("recent_days"),
        "purchase_rate": log(col("past_days") / (col("tenure_days") + HORIZON_DAYS)),
        "spend_per_day": log1p(col("past_spend").cast("double") / col("past_days")),
        "recent_spend": log1p("previous_spend"),
    }


def _positive_payment() -> Column:
    return only_if(col("payment_amount") > 0, "payment_amount")
