"""Compaction, erasure, publishing and staging with inferred types. All rows are synthetic test data."""

from datetime import date, datetime

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from tests.builders import events, lines, make_int_df, orders
from tests.comparing import assert_rows, connect, collect_rows
from tillhouse.plans.erasure import ERASURE_RULES, erase_inactive
from tillhouse.schemas import ACTIVITY, CUSTOMERS, ORDERS, RESEARCH, SALES
from tillhouse.sources.queries import infer_feed_types
from tillhouse.staging.cleaning import clean_delivery
from tillhouse.staging.compaction import compact, get_partition_file_stats
from tillhouse.staging.inferred import stage_inferred
from tillhouse.staging.queries import compact_staged_logs, stage_inferred_feeds


def fail_after_first_commit(monkeypatch):
    """Patch SparkSession.sql to allow the first table or partition commit (SET LOCATION) and fail all later ones."""
    original_sql = SparkSession.sql
    commit_statements = []

    def patched_sql(session, statement):
        if "SET LOCATION" in statement:
            commit_statements.append(statement)
            if statement != commit_statements[0]:
                raise InterruptedError
        return original_sql(session, statement)

    monkeypatch.setattr(SparkSession, "sql", patched_sql)


def test_compaction_recovers_from_failure_and_skips_compacted_partitions(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(ORDERS.staging)
    single_file_day = date(2024, 1, 9)
    for extra_rows in ([], [], [{"date_time": str(single_file_day)}]):
        table.append(
            clean_delivery(ORDERS, orders(spark, {}, {"date_time": None}, *extra_rows))
        )
    rows_before = collect_rows(table.read())
    files_before = collect_rows(
        table.read_days([single_file_day]).select(input_file_name())
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_first_commit(patch)
        compact(table)
    assert collect_rows(table.read()) == rows_before
    assert [compact(table), compact(table)] == [1, 0]
    assert collect_rows(table.read()) == rows_before
    assert_rows(get_partition_file_stats(table).select("files"), [(1,)] * 3)
    assert (
        collect_rows(table.read_days([single_file_day]).select(input_file_name()))
        == files_before
    )

    table.append(clean_delivery(ORDERS, orders(spark, {"date_time": None})))
    table.replace_days(clean_delivery(ORDERS, orders(spark, {"quantity": 5})), [])
    assert_rows(table.read("quantity"), zip([1, 1, 1, 1, 1, 5]))


def test_compaction_preserves_all_deliveries_in_one_file_per_partition(
    spark, awkward_snapshot
):
    stats_df = compact_staged_logs(spark, awkward_snapshot).filter(
        col("table_name") == ORDERS.name
    )
    with connect(awkward_snapshot) as connection:
        expected = connection.execute(
            """SELECT date_time::DATE, count(*), count(DISTINCT uniq_id), sum(payment_amount), 1 FROM (
                FROM (FROM user_order_log UNION ALL BY NAME FROM user_order_log_inc)
                QUALIFY row_number() OVER (PARTITION BY business_date, uniq_id ORDER BY id) = 1
            ) GROUP BY 1"""
        ).fetchall()
    assert_rows(stats_df.drop("table_name", "files_before"), expected)
    assert stats_df.agg(F.max("files_before")).first()[0] > 1


def test_erasure_recovers_from_failure_and_only_affects_inactive_customers(
    spark, warehouse, monkeypatch
):
    cutoff = datetime(2024, 2, 1)
    before_cutoff = "2024-01-31 23:59:59.999999"
    orders_df = orders(
        spark,
        {},
        {"customer_id": 2, "date_time": before_cutoff},
        {"customer_id": 2, "date_time": None},
    )
    orders_df = orders_df.union(
        orders(spark, {"uniq_id": "anonymous", "customer_id": None})
    )
    warehouse.table(ORDERS.staging).append(clean_delivery(ORDERS, orders_df))
    warehouse.table(ACTIVITY.staging).append(
        clean_delivery(
            ACTIVITY, events(spark, {"date_time": cutoff}, {"customer_id": 2})
        )
    )
    warehouse.table(CUSTOMERS).append(
        make_int_df(spark, "customer_id", zip([1, 3, 3, None]))
    )
    warehouse.table(SALES).append(
        make_int_df(spark, "customer_id payment_amount", [(1, 5), (2, 7)])
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_first_commit(patch)
        erase_inactive(warehouse, cutoff)
    files_per_run = []
    for _ in range(2):
        assert_rows(
            erase_inactive(warehouse, cutoff),
            [
                (ORDERS.name, 2, "anonymised", 2),
                (SALES.name, 2, "anonymised", 1),
                (ACTIVITY.name, 2, "deleted", 1),
                (CUSTOMERS.name, 3, "deleted", 2),
            ],
        )
        files_per_run.append(
            [
                collect_rows(warehouse.table(rule.spec).read(input_file_name()))
                for rule in ERASURE_RULES
            ]
        )
    assert files_per_run[0] == files_per_run[1]
    staged_df = warehouse.table(ORDERS.staging).read(
        "customer_id", "first_name", "last_name", "city_id"
    )
    assert_rows(
        staged_df,
        [(1, "Ana", "Ames", 1), (None, "Ana", "Ames", 1), *[(None, None, None, 1)] * 2],
    )
    assert_rows(warehouse.table(ACTIVITY.staging).read("customer_id"), [(1,)])
    assert_rows(warehouse.table(CUSTOMERS).read("customer_id"), [(1,), (None,)])
    assert_rows(
        warehouse.table(SALES).read("customer_id", "payment_amount"),
        [(1, 5), (None, 7)],
    )


def test_staging_infers_types_across_files_and_supports_any_column_name(
    spark, warehouse
):
    path_a = "a/customer_research.csv"
    path_b = "b/customer_research.csv"
    lines_df = lines(
        spark,
        (path_a, 'id,n,N,,line_no,a.b,n\n1,+1,2,u,3,x,y\n"broken\n1,2,3,4,5,6,7,8'),
        (path_b, "N,line_no\n.5,NA\n\n"),
        (path_a, "n\nlater"),
    )
    result = stage_inferred(warehouse, lines_df, RESEARCH)
    assert result.rows_written == 2
    assert_rows(
        result.cells().drop("feed", "line_no"),
        [
            (path_a, "n", 1, None, None),
            (path_a, "N", None, 2.0, None),
            (path_a, "line_no", 3, None, None),
            (path_a, "a.b", None, None, "x"),
            (path_b, "N", None, 0.5, None),
        ],
    )


def test_all_values_used_for_type_inference_are_staged(
    spark, awkward_snapshot, empty_snapshot
):
    inferred_df = infer_feed_types(spark, awkward_snapshot).filter(
        "column_name != 'id' AND value_count > 0"
    )
    staged_counts_df = (
        stage_inferred_feeds(spark, awkward_snapshot)
        .groupBy("feed", "column_name")
        .count()
    )
    assert collect_rows(staged_counts_df) == collect_rows(
        inferred_df, "feed", "column_name", "value_count"
    )
    assert_rows(stage_inferred_feeds(spark, empty_snapshot), [])
