"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from tests.builders import orders
from tillhouse.mart.calendar import build_calendar
from tillhouse.mart.retention import build_customer_retention, prefilter_pair_orders
from tillhouse.mart.sales import build_daily_sales_fact
from tillhouse.operators.joins import maybe_sharing_keys
from tillhouse.operators.skew import (
    salted_join,
    total,
    with_group_aggregates,
    with_running_aggregates,
    with_running_aggregates_per_key,
)
from tillhouse.reports import prices
from tillhouse.reports import queries as reports
from tillhouse.schemas import ORDERS, PRICES
from tillhouse.sources.snapshot import Snapshot
from tillhouse.staging.cleaning import clean_delivery, clean_with_duplicate_counts

DAY = date(2024, 1, 3)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def staging(spark, warehouse):
    table = warehouse.table(ORDERS.staging)
    table.append(clean_delivery(ORDERS, orders(spark, {}, {"date_time": "2024-01-01"})))
    return table


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size
        for _, size in df.groupBy(spark_partition_id()).agg(count("result")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_report_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, awkward_snapshot, plan_of
):
    plan = plan_of(reports.weekly_customer_flow(spark, awkward_snapshot))
    assert "row_number(), 1, Partial" in plan
    assert re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]) == [
        "id",
        "uniq_id",
        "date_time",
        "customer_id",
        "status",
    ]


def test_full_export_shuffles_only_duplicate_keys(spark):
    export_df = spark.range(1010).selectExpr(
        "id", "string(nullif(id % 1000, 0)) AS uniq_id", "id AS quantity"
    )
    # input_file_name() is empty after a shuffle, which identifies the shuffled rows.
    result = clean_with_duplicate_counts(ORDERS, export_df, "copies").select(
        "quantity", "copies", input_file_name() == ""
    )
    assert sorted(result.collect()) == [
        (i, 2 if i < 10 else 1, i < 10) for i in range(1000)
    ]


def test_sales_fact_prunes_partitions_and_avoids_shuffle(spark, staging, plan_of):
    plan = plan_of(
        build_daily_sales_fact(
            staging.read_days([DAY]), build_calendar(spark, DAY, DAY), DAY
        )
    )
    assert re.search(r"PartitionFilters: \[.*business_date#\d+ = 2024-01-03", plan)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_retention_plan_has_no_join_or_expand(staging, plan_of):
    plan = plan_of(build_customer_retention(staging.read(), DAY))
    assert "Join" not in plan
    assert "Expand" not in plan


def test_prefilter_drops_unrelated_history_with_broadcast_semi_join(spark, plan_of):
    history_df = spark.range(200_000).selectExpr(
        "id % 50000 AS customer_id", "id % 100 AS item_id"
    )
    filtered_df = prefilter_pair_orders(
        history_df, history_df.filter("customer_id < 500")
    )
    assert 2000 <= filtered_df.count() < 2010
    assert "BroadcastHashJoin LeftSemi" in plan_of(filtered_df)


def test_saturated_bloom_filter_has_no_false_negatives_across_key_types(spark):
    existing_df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    batch_df = spark.range(500).selectExpr("int(nullif(id, 0)) AS key")
    for words in (1, 64):
        assert (
            maybe_sharing_keys(existing_df, batch_df, ["key"], words)
            .filter("key IS NULL OR key < 500")
            .count()
            == 500
        )


def test_small_price_list_is_broadcast(
    spark, staging, awkward_snapshot, as_if_large, plan_of
):
    plan = plan_of(
        prices.audit_payments(
            staging.read(), Snapshot(spark, awkward_snapshot).export(PRICES)
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_running_aggregates_over_small_groups_use_single_shuffle(spark, plan_of):
    df = spark.range(50_000).withColumn("key", col("id") % 1000)
    plan = plan_of(
        with_running_aggregates_per_key(df, ["key"], ["id"], result=total(lit(1)))
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_aggregates(df, ["key"], result=count("*")),
        lambda df: with_running_aggregates(df, ["key"], ["id"], result=total(lit(1))),
        lambda df: with_running_aggregates_per_key(
            df, ["key"], ["id"], result=total(lit(1))
        ),
        lambda df: salted_join(df, df.selectExpr("id AS key", "id AS result"), ["key"]),
    ],
    ids=["group totals", "running totals", "running totals per key", "salted join"],
)
def test_hot_key_is_distributed_across_partitions(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(100_000).withColumn(
        "key", when(col("id") < 90_000, 0).otherwise(col("id"))
    )
    assert max_partition_fraction(operator(skewed_df)) < 0.2
