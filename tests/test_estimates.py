"""Test the accuracy of sketch estimates and iterative scores against exact brute-force results."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.comparing import read_deduplicated_orders, read_purchases, raw_rows
from tillhouse.reports import queries, sketches


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data_dir, awkward_snapshot):
    return str(data_dir / "sf0.1") if request.param == "realistic" else awkward_snapshot


def with_week(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(week=pdf.date_time.dt.to_period("W").dt.start_time.dt.date)


def assert_close(estimates: dict, exact: dict, scale: dict) -> None:
    """Assert that all errors are within 15% of `scale` and at least 95% are within 5%, with a minimum tolerance for small groups."""
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - exact[key]), scale[key]) for key in exact]
    assert all(error <= max(0.15 * size, 5) for error, size in errors)
    assert np.mean([error <= max(0.05 * size, 2) for error, size in errors]) >= 0.95


def test_approx_distinct_customers_within_tolerance_for_all_grouping_sets(
    spark, folder
):
    orders_pdf = with_week(
        raw_rows(folder, "user_order_log").dropna(
            subset=["customer_id", "item_id", "date_time"]
        )
    )
    exact = orders_pdf.groupby(["week", "item_id"]).customer_id.nunique().to_dict()
    exact |= {
        (week, None): count
        for week, count in orders_pdf.groupby("week").customer_id.nunique().items()
    }
    exact |= {
        (None, item): count
        for item, count in orders_pdf.groupby("item_id").customer_id.nunique().items()
    }
    exact[None, None] = orders_pdf.customer_id.nunique()
    estimates = queries.approx_distinct_customers(spark, folder).collect()
    assert_close({(week, item): count for week, item, count in estimates}, exact, exact)


def test_approx_distinct_customers_returns_zero_total_for_empty_input(
    spark, empty_snapshot
):
    assert queries.approx_distinct_customers(spark, empty_snapshot).collect() == [
        (None, None, 0)
    ]


def test_approx_week_overlap_within_tolerance_for_all_week_pairs(spark, folder):
    activity_pdf = with_week(
        raw_rows(folder, "user_activity_log").dropna(
            subset=["customer_id", "date_time"]
        )
    )
    visitors = activity_pdf.groupby("week").customer_id.agg(set)
    week_pairs = list(combinations(visitors.index, 2))
    assert_close(
        {
            (week_a, week_b): count
            for week_a, week_b, count in queries.approx_week_overlap(
                spark, folder
            ).collect()
        },
        {
            (week_a, week_b): len(visitors[week_a] & visitors[week_b])
            for week_a, week_b in week_pairs
        },
        {
            (week_a, week_b): len(visitors[week_a] | visitors[week_b])
            for week_a, week_b in week_pairs
        },
    )


def test_sketches_are_compact_and_accurate_at_high_cardinality(spark):
    week = (col("id") / 500_000).cast("int")
    visits_df = spark.range(1_000_000).select(
        (col("id") - week * 200_000).alias("customer_id"),
        lit(1).alias("item_id"),
        date_add(lit("2024-01-01"), week * 7).alias("date_time"),
    )
    visitor_sketches_df = sketches.build_visitor_sketches(visits_df)
    buyer_sketches_df = sketches.build_buyer_sketches(visits_df)
    assert (
        max(
            len(row.sketch)
            for row in visitor_sketches_df.collect() + buyer_sketches_df.collect()
        )
        < 300_000
    )
    assert sketches.estimate_week_overlap(
        visitor_sketches_df
    ).first().shared_estimate == pytest.approx(200_000, rel=0.05)
    total_df = sketches.estimate_buyers(buyer_sketches_df).where(
        "week_start IS NULL AND item_id IS NULL"
    )
    assert total_df.first().customer_estimate == pytest.approx(800_000, rel=0.03)


def test_approx_payment_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    shipped_pdf = (
        read_deduplicated_orders(folder)
        .query("status == 'shipped'")
        .dropna(subset=["city_id", "payment_amount"])
    )
    payments_by_city = {
        None: shipped_pdf.payment_amount,
        **dict(list(shipped_pdf.groupby("city_id").payment_amount)),
    }
    rows = queries.approx_payment_quantiles(spark, folder).collect()
    assert {row.city_id: row.payment_count for row in rows} == {
        city: len(amounts) for city, amounts in payments_by_city.items()
    }
    for row in rows:
        amounts = payments_by_city[row.city_id]
        for name, quantile in sketches.QUANTILES.items():
            assert (amounts == row[name]).any()
            assert (amounts < row[name]).mean() <= quantile + 0.005
            assert (amounts <= row[name]).mean() >= quantile - 0.005


def test_next_purchase_rank_matches_exact_pagerank(spark, folder):
    purchases_pdf = (
        read_purchases(folder)
        .dropna(subset="item_id")
        .sort_values(["customer_id", "date_time", "id"])
    )
    codes, items = pd.factorize(purchases_pdf.item_id)
    is_transition = (
        purchases_pdf.customer_id.values[1:] == purchases_pdf.customer_id.values[:-1]
    ) & (codes[1:] != codes[:-1])
    weights = np.zeros((len(items), len(items)))
    np.add.at(weights, (codes[:-1][is_transition], codes[1:][is_transition]), 1)
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    exact = np.linalg.solve(
        np.eye(len(items)) - 0.85 * transition_matrix.T, np.ones(len(items))
    )

    scores = dict(queries.next_purchase_rank(spark, folder).collect())
    assert scores == pytest.approx(dict(zip(items, exact / exact.sum())), rel=1e-7)
