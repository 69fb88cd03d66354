"""Tests that the skew-resistant operators match single-machine reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.builders import make_df, make_int_df
from tests.comparing import assert_rows
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import find_orphan_rows, filter_keys_not_in
from tillhouse.operators.ranking import keep_first, keep_first_where
from tillhouse.operators.skew import (
    latest,
    total,
    with_group_aggregates,
    with_running_aggregates,
    with_running_aggregates_per_key,
)
from tillhouse.operators.temporal import (
    asof_join,
    asof_lookup,
    merge_intervals,
    get_slot_endpoints,
    aggregate_within_intervals,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEWED_KEYS = [*[5] * 12, 1, 2, 8, 9, None]


def timestamp_at_minute(minute):
    return datetime(2024, 1, 1) + timedelta(minutes=minute)


def test_keep_first_treats_null_keys_as_equal(spark):
    df = make_int_df(
        spark, "key id", [(1, 2), (1, 1), (None, 4), (None, 3), (2, 5), (2, 5)]
    )
    assert_rows(keep_first(df, ["key"], ["id"]), [(1, 1), (None, 3), (2, 5)])


def test_keep_first_where_deduplicates_before_filtering(spark):
    df = make_int_df(
        spark,
        "key id day",
        [(1, 1, 6), (1, 2, 7), (2, 3, 7), (2, 4, 6), (3, 5, None), (3, 6, 7)],
    )
    assert_rows(keep_first_where(df, ["key"], ["id"], col("day") == 7), [(2, 3, 7)])


@pytest.mark.parametrize(
    ("stored", "unseen"), [([], [1, 2, None]), ([1, 1], [2]), ([1, None], [])]
)
def test_key_filter_follows_sql_not_in_semantics(spark, stored, unseen):
    source_df = make_int_df(spark, "key", zip([1, 2, None]))
    assert_rows(
        filter_keys_not_in(source_df, make_int_df(spark, "key", zip(stored)), "key"),
        zip(unseen),
    )


def test_find_orphan_rows_ignores_null_keys(spark):
    child_df = make_int_df(spark, "key", zip([1, 2, None]))
    parent_df = make_int_df(spark, "key", zip([1, None]))
    assert_rows(find_orphan_rows(child_df, parent_df, "key"), [(2,)])


@pytest.mark.parametrize(
    "hot_rows", [1, 50, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_group_aggregates_are_added_to_every_row(spark, hot_rows):
    rng = random.Random(1)
    rows = [(rng.choice(SKEWED_KEYS), rng.randrange(5)) for _ in range(200)] + [
        (7, None)
    ]
    sums = {
        key: sum(value for row_key, value in rows if row_key == key)
        for key in SKEWED_KEYS
    }
    result = with_group_aggregates(
        make_int_df(spark, "key value", rows),
        ["key"],
        hot_rows=hot_rows,
        sum=F.sum("value"),
    )
    assert_rows(result, [(key, value, sums.get(key)) for key, value in rows])


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_running_aggregates_carry_across_partitions(spark, keys):
    rng = random.Random(2)
    rows = [
        (rng.choice(SKEWED_KEYS), index, index if index < 40 or index > 380 else None)
        for index in range(400)
    ]
    expected = []
    for key, index, value in rows:
        preceding = [
            row[2]
            for row in rows[:index]
            if row[2] is not None and (row[0] == key or not keys)
        ]
        expected.append(
            (key, index, value, preceding[-1] if preceding else None, sum(preceding))
        )

    value = col("value")
    df = make_int_df(spark, "key place value", rng.sample(rows, len(rows)))
    assert_rows(
        with_running_aggregates(
            df, keys, ["place"], last=latest(value), sum=total(value)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "hot_rows", [1, 50, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_running_aggregates_are_independent_of_hot_key_threshold(spark, hot_rows):
    rng = random.Random(7)
    rows = [
        (rng.choice(SKEWED_KEYS), index, rng.choice([index, None]))
        for index in range(200)
    ]
    df = make_int_df(spark, "key place value", rows)
    aggregates = {"last": latest(col("value")), "sum": total(lit(2))}
    expected = with_running_aggregates(df, ["key"], ["place"], **aggregates)
    result = with_running_aggregates_per_key(
        df, ["key"], ["place"], hot_rows=hot_rows, **aggregates
    )
    assert result.dtypes == expected.dtypes
    assert_rows(result, expected.collect())


def test_asof_join_matches_latest_entry_and_breaks_ties(spark):
    rng = random.Random(3)
    times = [*range(12), None]
    events = [(rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(200)]
    entries = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), entry_id) for entry_id in range(30)
    ]

    def find_latest_entry_id(key, ts):
        candidates = [
            entry
            for entry in entries
            if None not in (*entry, ts) and entry[0] == key and entry[1] <= ts
        ]
        return max(candidates)[2] if candidates else None

    result = asof_join(
        make_int_df(spark, "key at", events),
        make_int_df(spark, "key at id", entries),
        ["key"],
        "at",
        ["id"],
    )
    assert_rows(result, [(*event, find_latest_entry_id(*event)) for event in events])


@pytest.mark.parametrize(
    "max_entries", [0, 100], ids=["too many to broadcast", "broadcast"]
)
def test_asof_lookup_returns_same_rows_with_and_without_broadcast(spark, max_entries):
    prices_df = make_int_df(
        spark,
        "key at price",
        [(1, 10, 100), (1, 20, None), (1, 30, 300), (None, 0, 9), (2, None, 9)],
    )
    expected = [(1, 9, None), (1, 10, 100), (1, 19, 100), (1, 20, None), (1, 99, 300)]
    expected += [(1, None, None), (None, 5, None), (2, 5, None)]
    events_df = make_int_df(spark, "key at", expected)
    assert_rows(asof_lookup(events_df, prices_df, ["key"], "at", max_entries), expected)


def test_points_are_counted_once_per_interval_with_inclusive_bounds(spark):
    rng = random.Random(4)
    intervals = {
        (
            rng.randrange(2),
            timestamp_at_minute(rng.randrange(60)),
            timestamp_at_minute(rng.randrange(90)),
        )
        for _ in range(60)
    }
    points = [
        (rng.randrange(2), timestamp_at_minute(rng.randrange(90))) for _ in range(60)
    ]
    result = aggregate_within_intervals(
        make_df(
            spark,
            {"key": "bigint", "start": "timestamp_ntz", "end": "timestamp_ntz"},
            intervals,
        ),
        make_df(spark, {"key": "bigint", "at": "timestamp_ntz"}, points),
        ["key"],
        (col("start"), col("end")),
        "at",
        slot_minutes=7,
        inside=F.count("at"),
    )
    expected = [
        (key, start, end, sum(k == key and start <= ts <= end for k, ts in points))
        for key, start, end in intervals
    ]
    assert_rows(result, expected)


def test_get_slot_endpoints_returns_first_and_last_point_per_slot(spark):
    points_df = make_df(
        spark,
        {"key": "bigint", "at": "timestamp_ntz"},
        [(1, timestamp_at_minute(minute)) for minute in (0, 4, 9, 10, 10)],
    )
    assert_rows(
        get_slot_endpoints(points_df, ["key"], "at", 10),
        [
            (1, timestamp_at_minute(0)),
            (1, timestamp_at_minute(9)),
            (1, timestamp_at_minute(10)),
        ],
    )


def test_merge_intervals_gap_threshold_is_inclusive(spark):
    intervals = [(0, 200), (40, 41), (100, 101), (230, 230), (261, 262), (261, 261)]
    schema = {
        "key": "bigint",
        "start": "timestamp_ntz",
        "end": "timestamp_ntz",
        "count": "bigint",
    }
    intervals_df = make_df(
        spark,
        schema,
        [
            (1, timestamp_at_minute(start), timestamp_at_minute(end), 1)
            for start, end in intervals
        ],
    )
    merged_df = merge_intervals(intervals_df, ["key"], "start", "end", 30, ["count"])
    assert_rows(
        merged_df,
        [
            (1, timestamp_at_minute(0), timestamp_at_minute(230), 4),
            (1, timestamp_at_minute(261), timestamp_at_minute(262), 2),
        ],
    )


def test_connected_components_handles_long_chains_and_hubs(spark, capsys):
    shuffled_nodes = random.Random(5).sample(range(100, 140), 40)
    groups = [list(range(-5, 30)), shuffled_nodes]
    edges = [edge for chain in groups for edge in zip(chain, chain[1:])]
    edges += [(999, spoke) for spoke in range(500, 600)] + [
        (77, 77),
        (78, None),
        edges[0],
    ]
    groups.append([*range(500, 600), 999])
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    components_df = connected_components(make_int_df(spark, "a b", edges), "a", "b")
    assert_rows(components_df, expected)

    # Squaring the plan's size estimate on every iteration would stall the query planner on longer chains.
    components_df.explain("cost")
    assert "KiB" in capsys.readouterr().out


@pytest.mark.parametrize("limit", [0, 100], ids=["salted", "unsalted"])
def test_page_rank_matches_exact_solution(spark, limit):
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 2, 1),
        (1, 0, 1),
        (2, 0, 2),
        (2, 3, 2),
        (4, 4, 0),
        (5, 0, 1),
    ]
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    exact_scores = np.linalg.solve(np.eye(6) - 0.85 * transition_matrix.T, np.ones(6))

    scores = dict(
        page_rank(
            make_int_df(spark, "source target weight", edges), unsalted_nodes=limit
        ).collect()
    )
    assert scores == pytest.approx(
        dict(enumerate(exact_scores / exact_scores.sum())), abs=1e-9
    )


@pytest.mark.parametrize(
    "narrow_items", [1, 4, 64], ids=["all wide", "mixed", "all narrow"]
)
def test_itemsets_match_brute_force(spark, narrow_items):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(12), rng.choice([1, 2, 3, 4, 4, 9]))) for _ in range(30)
    ]
    baskets += [list(range(20, 26))] * 3 + [list(range(40))]
    support = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )

    baskets_df = make_int_df(
        spark,
        "basket item",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )
    result = find_frequent_itemsets(
        baskets_df, min_baskets=3, max_size=4, narrow_items=narrow_items
    )
    assert_rows(
        result, [(itemset, count) for itemset, count in support.items() if count >= 3]
    )
