"""Tests that the models beat simple baselines on holdout periods without data leakage."""

from collections import Counter
from datetime import datetime
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.builders import orders
from tests.comparing import assert_rows, read_deduplicated_orders, read_purchases
from tests.snapshots import generate_edge_case_tables, write_snapshot
from tillhouse.models import queries
from tillhouse.models.recommendations import (
    MIN_AFFINITY,
    MIN_LINKS,
    PRIOR_LINKS,
    recommend_items,
)
from tillhouse.sources.snapshot import FIRST_INCREMENT_DAY

CUTOFF = pd.Timestamp(queries.CUSTOMER_CUTOFF)
DAY = pd.Timedelta(days=1)
MODELS = [
    queries.churn_prediction,
    queries.customer_value_forecast,
    queries.customer_segments,
    queries.refund_risk,
    queries.item_recommendations,
    queries.item_demand_forecast,
]


@pytest.fixture(scope="module")
def realistic(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["realistic", "awkward_snapshot"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark):
    """Return a function that runs a model on a snapshot and caches the pandas result across tests."""
    return cache(lambda model, snapshot: model(spark, snapshot).toPandas())


def between(df, start, end):
    return df[(df.date_time >= start) & (df.date_time < end)]


def squared_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).sum()


def area_under_roc(labels, scores) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_last_purchase_times(snapshot) -> pd.Series:
    purchases = read_purchases(snapshot)
    return (
        purchases[purchases.date_time < CUTOFF].groupby("customer_id").date_time.max()
    )


def sum_spend_by_customer(purchases, customer_ids) -> list:
    paid_purchases = purchases[purchases.payment_amount.astype(float) > 0]
    return list(
        paid_purchases.groupby("customer_id")
        .payment_amount.sum()
        .reindex(customer_ids, fill_value=0)
    )


def items_by_customer(snapshot, earlier: bool) -> dict:
    purchases = read_purchases(snapshot).dropna(subset="item_id")
    return (
        purchases[(purchases.date_time < CUTOFF) == earlier]
        .groupby("customer_id")
        .item_id.agg(set)
        .to_dict()
    )


def get_daily_units_sold(snapshot) -> pd.Series:
    sales = read_deduplicated_orders(snapshot).query(
        "status == 'shipped' and quantity > 0"
    )
    return sales.groupby(["item_id", sales.date_time.dt.normalize()]).quantity.sum()


def lookup_units_sold(units, forecast, shift=0 * DAY):
    lookup_keys = pd.MultiIndex.from_arrays(
        [forecast.item_id, pd.to_datetime(forecast.forecast_date) + shift]
    )
    return units.reindex(lookup_keys, fill_value=0).to_numpy()


def test_every_existing_customer_gets_churn_label_and_probability(result_of, folder):
    result = result_of(queries.churn_prediction, folder)
    retained_ids = between(
        read_purchases(folder), CUTOFF, CUTOFF + 28 * DAY
    ).customer_id
    assert sorted(result.customer_id) == list(get_last_purchase_times(folder).index)
    assert (result.churned == ~result.customer_id.isin(retained_ids)).all()
    assert result.churn_probability.between(0, 1).all()


def test_churn_model_beats_recency_baseline_and_is_calibrated(result_of, realistic):
    result = result_of(queries.churn_prediction, realistic)
    recency = CUTOFF - result.customer_id.map(get_last_purchase_times(realistic))
    assert area_under_roc(result.churned, result.churn_probability) > area_under_roc(
        result.churned, recency
    )
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.15
    )


def test_every_existing_customer_gets_previous_actual_and_predicted_spend(
    result_of, folder
):
    result = result_of(queries.customer_value_forecast, folder)
    assert sorted(result.customer_id) == list(get_last_purchase_times(folder).index)
    for column, start in (
        ("previous_spend", CUTOFF - 28 * DAY),
        ("actual_spend", CUTOFF),
    ):
        assert list(result[column]) == sum_spend_by_customer(
            between(read_purchases(folder), start, start + 28 * DAY), result.customer_id
        )
    assert (result.predicted_spend >= 0).all()


def test_spend_forecast_beats_previous_four_weeks_baseline(result_of, realistic):
    log_values = np.log1p(
        result_of(queries.customer_value_forecast, realistic).astype(float)
    )
    actual = log_values.actual_spend
    assert squared_error(log_values.predicted_spend, actual) < squared_error(
        log_values.previous_spend, actual
    )


def test_every_customer_gets_rfm_features_and_identical_features_share_a_segment(
    result_of, folder
):
    result = result_of(queries.customer_segments, folder).sort_values("customer_id")
    as_of_date = pd.Timestamp(FIRST_INCREMENT_DAY)
    purchases = between(read_purchases(folder), pd.Timestamp(0), as_of_date)
    purchase_dates = purchases.date_time.dt.normalize().groupby(purchases.customer_id)
    assert list(result.recency_days) == list(
        (as_of_date - purchase_dates.max()).dt.days
    )
    assert list(result.frequency) == list(purchase_dates.nunique())
    assert list(result.spend) == sum_spend_by_customer(purchases, result.customer_id)
    assert (
        result.groupby(["recency_days", "frequency", "spend"]).segment.nunique() == 1
    ).all()


def test_segments_have_lower_inertia_than_spend_quintiles(result_of, realistic):
    result = result_of(queries.customer_segments, realistic)
    log_rfm = np.log1p(result[["recency_days", "frequency", "spend"]].astype(float))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)

    def inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(result.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == result.segment).mean() >= 0.97
    assert inertia(result.segment) < inertia(
        pd.qcut(log_rfm.spend.rank(method="first"), 5, labels=False)
    )


def test_every_holdout_purchase_gets_refund_label_and_probability(result_of, folder):
    result = result_of(queries.refund_risk, folder)
    holdout = between(
        read_purchases(folder).dropna(subset="item_id"), CUTOFF, CUTOFF + 14 * DAY
    )
    refunds = read_deduplicated_orders(folder).query("status == 'refunded'")
    pairs = holdout.merge(
        refunds, on=["customer_id", "item_id"], suffixes=("", "_refund")
    )
    refunded = pairs[
        (pairs.date_time_refund - pairs.date_time).between(
            0 * DAY, 14 * DAY, inclusive="right"
        )
    ]
    assert len(result) == len(holdout)
    assert set(result[result.refunded].uniq_id) == set(refunded.uniq_id)
    assert result.refund_probability.between(0, 1).all()


def test_refund_model_beats_item_refund_rate_baseline(result_of, realistic):
    result = result_of(queries.refund_risk, realistic)
    order_lines = read_deduplicated_orders(realistic)
    history = order_lines[order_lines.date_time < CUTOFF]
    refund_rate = result.item_id.map(
        (history.status == "refunded").groupby(history.item_id).mean()
    ).fillna(0)
    assert area_under_roc(result.refunded, result.refund_probability) > area_under_roc(
        result.refunded, refund_rate
    )


def test_every_existing_customer_gets_top_ten_unpurchased_items(result_of, folder):
    result = result_of(queries.item_recommendations, folder).sort_values("place")
    history = items_by_customer(folder, earlier=True)
    catalogue = set().union(*history.values())
    assert set(result.customer_id) == {
        customer for customer, items in history.items() if catalogue - items
    }
    for customer, recommendations in result.groupby("customer_id"):
        candidates = catalogue - history[customer]
        assert list(recommendations.place) == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len(set(recommendations.item_id) & candidates) == len(recommendations)
        assert recommendations.score.is_monotonic_decreasing


def test_recommendation_hit_rate_beats_bestseller_baseline(result_of, realistic):
    recommended = (
        result_of(queries.item_recommendations, realistic)
        .groupby("customer_id")
        .item_id.agg(set)
    )
    history = items_by_customer(realistic, earlier=True)
    holdout = items_by_customer(realistic, earlier=False)
    buyer_counts = Counter(item for items in history.values() for item in items)
    bestsellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    hits = baseline_hits = 0
    for customer in history.keys() & holdout.keys():
        baseline = [
            item
            for item in bestsellers[: 10 + len(history[customer])]
            if item not in history[customer]
        ][:10]
        hits += bool(holdout[customer] & recommended[customer])
        baseline_hits += bool(holdout[customer] & set(baseline))
    assert hits > baseline_hits


def test_recommendations_match_brute_force_scoring(result_of, folder):
    history = (
        read_purchases(folder).dropna(subset="item_id").query("date_time < @CUTOFF")
    )
    history = history.sort_values(["customer_id", "date_time", "id"])
    (customer_idx, customers), (item_idx, items) = pd.factorize(
        history.customer_id
    ), pd.factorize(history.item_id)
    purchased = np.zeros((len(customers), len(items)))
    links = np.zeros((len(items), len(items)))
    purchased[customer_idx, item_idx] = 1
    is_transition = (customer_idx[1:] == customer_idx[:-1]) & (
        item_idx[1:] != item_idx[:-1]
    )
    np.add.at(links, (item_idx[:-1][is_transition], item_idx[1:][is_transition]), 1)
    links = links + links.T

    degrees = links.sum(axis=1, keepdims=True)
    affinity = (links - degrees * degrees.T / links.sum()) / (degrees + PRIOR_LINKS)
    affinity[(affinity < MIN_AFFINITY) | (links < MIN_LINKS)] = 0
    scores = purchased.sum(
        axis=0
    ) / purchased.sum() + purchased @ affinity / purchased.sum(axis=1, keepdims=True)
    ranked_scores = -np.sort(-scores * (1 - purchased))

    result = result_of(queries.item_recommendations, folder)
    expected = ranked_scores[
        customers.get_indexer(result.customer_id), result.place - 1
    ]
    assert np.allclose(result.score, expected, rtol=0, atol=1e-11)


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    purchases = [(1, 10), (1, 20), (1, 30), (2, 10), (3, 10), (3, 30)]
    orders_df = orders(
        spark,
        *({"customer_id": customer, "item_id": item} for customer, item in purchases),
    )
    assert_rows(
        recommend_items(orders_df, queries.CUSTOMER_CUTOFF).drop("score"),
        [(2, 1, 30), (2, 2, 20), (3, 1, 20)],
    )


def test_every_previously_sold_item_gets_seven_days_of_actual_and_predicted_units(
    result_of, folder
):
    result = result_of(queries.item_demand_forecast, folder)
    units = get_daily_units_sold(folder)
    assert len(result) == 7 * len(
        {item for item, day in units.index if day.date() < queries.DEMAND_CUTOFF}
    )
    assert (result.actual_units == lookup_units_sold(units, result)).all()
    assert (result.predicted_units >= 0).all()


def test_demand_forecast_beats_seasonal_naive_baseline(result_of, realistic):
    result = result_of(queries.item_demand_forecast, realistic)
    baseline = lookup_units_sold(
        get_daily_units_sold(realistic), result, shift=-7 * DAY
    )
    assert squared_error(result.predicted_units, result.actual_units) < squared_error(
        baseline, result.actual_units
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "keys", "prediction"),
    [
        (
            queries.churn_prediction,
            queries.CUSTOMER_CUTOFF,
            ["customer_id"],
            "churn_probability",
        ),
        (
            queries.customer_value_forecast,
            queries.CUSTOMER_CUTOFF,
            ["customer_id"],
            "predicted_spend",
        ),
        (
            queries.refund_risk,
            queries.CUSTOMER_CUTOFF,
            ["uniq_id"],
            "refund_probability",
        ),
        (
            queries.item_recommendations,
            queries.CUSTOMER_CUTOFF,
            ["customer_id", "place"],
            "score",
        ),
        (
            queries.item_demand_forecast,
            queries.DEMAND_CUTOFF,
            ["item_id", "forecast_date"],
            "predicted_units",
        ),
    ],
    ids=["churn", "value", "refunds", "recommendations", "demand"],
)
def test_no_future_data_leakage(
    spark, awkward_snapshot, tmp_path, model, cutoff, keys, prediction
):
    tables = generate_edge_case_tables(seed=1)
    cutoff_time = datetime.combine(cutoff, datetime.min.time())
    for table_name in ("user_order_log", "user_activity_log"):
        tables[table_name] += [
            {
                **row,
                "id": 10**6 + index,
                "uniq_id": f"future{index}",
                "date_time": cutoff_time,
            }
            for index, row in enumerate(tables[table_name])
        ]

    def collect_predictions(snapshot):
        return {
            row[:-1]: row[-1]
            for row in model(spark, snapshot).select(*keys, prediction).collect()
        }

    baseline = collect_predictions(awkward_snapshot)
    with_future = collect_predictions(write_snapshot(tmp_path, tables))
    assert len(set(baseline.values())) > 1
    assert np.isfinite(list(baseline.values())).all()
    assert {key: with_future[key] for key in baseline} == pytest.approx(
        baseline, rel=1e-6
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_snapshot_returns_no_predictions(spark, empty_snapshot, model):
    assert_rows(model(spark, empty_snapshot), [])
