"""Tests for dimension and fact tables, using a small hand-computed example and edge cases."""

from datetime import date, datetime

import pytest

from tests.builders import make_int_df, orders, write_text
from tests.comparing import assert_rows, collect_rows
from tillhouse.mart import retention
from tillhouse.mart.calendar import (
    build_calendar,
    build_calendar_from_orders,
    extend_calendar,
)
from tillhouse.mart.customers import build_customer_history, upsert_customers
from tillhouse.mart.dimensions import CITY, CUSTOMER, ITEM, extend_dimension
from tillhouse.mart.sales import (
    SALES_HISTORY,
    rebuild_history_days,
    build_sales_fact,
    build_daily_sales_fact,
)
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.schemas import CUSTOMERS, ITEMS, ORDERS, RETENTION
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import read_feed
from tillhouse.staging.cleaning import clean_delivery, deduplicate_by_key

DAY = date(2024, 1, 3)
# The customers and orders are synthetic test data.
WORKED_EXAMPLE_CSV = """\
id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount,status
1,u01,2024-01-01 09:00:00,2,Birch,1,Ana,Ames,10,tea,1,40.00,shipped
2,u02,2024-01-03 00:00:00,1,Alder,1,Ana,Ames,10,tea,2,60.00,shipped
3,u03,2024-01-03 10:00:00,1,Alder,2,Bo,Berg,10,tea,1,100.00,shipped
4,u04,2024-01-03 11:00:00,1,Alder,3,Cy,Cole,10,tea,1,100.00,shipped
5,u05,2024-01-03 12:00:00,2,Birch,4,Di,Dunn,20,jam,1,50.00,shipped
6,u06,2024-01-03 13:00:00,2,Birch,4,Di,Dunn,20,jam,1,20.00,refunded
7,u07,2024-01-03 14:00:00,1,Alder,2,Bo,Berg,30,oil,1,70.00,shipped
8,u08,2024-01-08 09:00:00,1,Alder,2,Bo,Berg,30,oil,1,75.00,shipped
9,u03,2024-01-03 15:00:00,1,Alder,2,Bo,Berg,10,tea,9,999.00,shipped
"""


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    path = write_text(
        tmp_path_factory.mktemp("case") / "orders.csv", WORKED_EXAMPLE_CSV
    )
    return materialize(
        deduplicate_by_key(read_feed(spark, path, ORDERS.delivered_columns))
    )


@pytest.mark.parametrize(
    ("dimension", "members"),
    [
        (CITY, [(1, "Alder"), (2, "Birch")]),
        (ITEM, [(10, "tea"), (20, "jam"), (30, "oil")]),
        (
            CUSTOMER,
            [
                (1, "Ana", "Ames", 2),
                (2, "Bo", "Berg", 1),
                (3, "Cy", "Cole", 1),
                (4, "Di", "Dunn", 2),
            ],
        ),
    ],
    ids=["city", "item", "customer"],
)
def test_extend_dimension_is_idempotent(warehouse, case, dimension, members):
    assert extend_dimension(warehouse, dimension, case, DAY) == len(members)
    assert extend_dimension(warehouse, dimension, case, DAY) == 0
    assert_rows(warehouse.table(dimension.spec).read(*dimension.columns), members)


def test_new_item_with_conflicting_names_is_reported_and_existing_item_is_unchanged(
    spark, warehouse
):
    extend_dimension(warehouse, ITEM, orders(spark, {}), DAY)
    orders_df = orders(
        spark,
        {"item_name": "green tea"},
        {"item_id": 77},
        {"item_id": 77, "item_name": None},
    )
    assert extend_dimension(warehouse, ITEM, orders_df, DAY) == 2
    assert_rows(
        warehouse.table(ITEMS).read(*ITEM.columns),
        [(10, "tea"), (77, "tea"), (77, None)],
    )
    assert_rows(warehouse.table(ITEM.repeats).read(), [(77, 2)])


def test_all_duplicate_items_are_reported_even_when_none_are_inserted(spark, warehouse):
    warehouse.table(ITEMS).append(spark.range(50).selectExpr("id % 25 AS item_id"))
    assert extend_dimension(warehouse, ITEM, orders(spark, {}), DAY) == 0
    assert_rows(
        warehouse.table(ITEM.repeats).read(), [(item_id, 2) for item_id in range(25)]
    )


@pytest.mark.parametrize(("dimension", "added"), [(CITY, 0), (CUSTOMER, 0), (ITEM, 1)])
def test_existing_null_key_blocks_inserts_except_items_required_by_facts(
    spark, warehouse, dimension, added
):
    assert (
        extend_dimension(
            warehouse, dimension, orders(spark, {dimension.key: None}), DAY
        )
        == 1
    )
    assert (
        extend_dimension(
            warehouse, dimension, orders(spark, {dimension.key: None}, {}), DAY
        )
        == added
    )


def test_extend_calendar_inserts_only_missing_days(spark, warehouse, case):
    assert (
        extend_calendar(warehouse, build_calendar(spark, date(2023, 12, 31), DAY), DAY)
        == 4
    )
    assert extend_calendar(warehouse, build_calendar_from_orders(case), DAY) == 5
    assert extend_calendar(warehouse, build_calendar_from_orders(case), DAY) == 0


def test_upsert_customers_is_idempotent(spark, warehouse, case):
    table = warehouse.table(CUSTOMERS)
    table.append(make_int_df(spark, "customer_id city_id", [(1, 8), (1, 9), (None, 9)]))
    outcomes_df = upsert_customers(warehouse, case, DAY)
    assert_rows(
        outcomes_df,
        [(1, "replaced"), (2, "inserted"), (3, "inserted"), (4, "inserted")],
    )
    assert_rows(
        table.read("customer_id", "city_id"),
        [(1, 1), (2, 1), (3, 1), (4, 2), (None, 9)],
    )

    rows_before = collect_rows(table.read())
    upsert_customers(warehouse, case, date(2024, 2, 1))
    assert collect_rows(table.read()) == rows_before


def test_returning_to_previous_city_creates_new_customer_version(spark):
    noon = datetime(2024, 1, 3, 12)
    next_day = datetime(2024, 1, 4)
    df = orders(
        spark,
        {"city_id": 1},
        {"city_id": None},
        {"city_id": None},
        {"city_id": 1, "date_time": next_day},
    )
    assert_rows(
        build_customer_history(df).select(
            "version_no", "city_id", "valid_from", "valid_to", "order_count"
        ),
        [
            (1, 1, noon, noon, 1),
            (2, None, noon, next_day, 2),
            (3, 1, next_day, None, 1),
        ],
    )


def test_sales_fact_negates_refunds_and_relabels_them_as_shipped(spark, case):
    sales_df = build_daily_sales_fact(case, build_calendar(spark, DAY, DAY), DAY)
    expected = [(20240103, amount, "shipped") for amount in (60, 100, 100, 50, -20, 70)]
    assert_rows(sales_df.select("date_id", "payment_amount", "status"), expected)


def test_history_rebuild_overwrites_only_requested_days(spark, warehouse, case):
    calendar_df = build_calendar(spark, DAY, DAY)
    history_table = warehouse.table(SALES_HISTORY)
    history_table.append(build_sales_fact(case, calendar_df))
    warehouse.table(ORDERS.staging).append(
        clean_delivery(ORDERS, orders(spark, {}, {"date_time": "2024-01-01"}))
    )
    for _ in range(2):
        assert (
            rebuild_history_days(warehouse, calendar_df, [DAY, date(2024, 1, 8)]) == 1
        )
        assert_rows(
            history_table.read("uniq_id", "date_id"), [("u01", None), ("k1", 20240103)]
        )


def test_customer_item_summary_counts_history_once_per_sale_on_run_date(case):
    assert_rows(
        retention.summarize_customer_items(case, DAY),
        [
            (1, 10, 2, 0, 120, datetime(2024, 1, 3)),
            (2, 10, 1, 0, 100, datetime(2024, 1, 3, 10)),
            (3, 10, 1, 0, 100, datetime(2024, 1, 3, 11)),
            (4, 20, 4, 1, 60, datetime(2024, 1, 3, 13)),
            (2, 30, 2, 0, 140, datetime(2024, 1, 8, 9)),
        ],
    )


def test_retention_sums_distinct_totals_and_excludes_items_with_later_orders(case):
    assert_rows(
        retention.build_customer_retention(case, DAY),
        [
            (2, 1, 0, "weekly", 1, 10, 100, 120, None),
            (0, 1, 1, "weekly", 1, 20, None, 60, 60),
        ],
    )


def test_customer_whose_only_order_has_null_key_is_neither_new_nor_returning(spark):
    retention_df = retention.build_customer_retention(
        orders(spark, {"uniq_id": None, "status": "refunded"}), DAY
    )
    assert_rows(retention_df, [(0, 0, 0, "weekly", 1, 10, None, None, None)])


def test_weekly_retention_uses_calendar_weeks_and_non_distinct_sums(case):
    assert_rows(
        retention.build_weekly_retention(case),
        [
            (2024, 2, 1, 0, "weekly", 1, 10, 200, 100, None),
            (2024, 0, 1, 1, "weekly", 1, 20, None, 30, 30),
            (2024, 1, 0, 0, "weekly", 1, 30, 70, None, None),
            (2024, 1, 0, 0, "weekly", 2, 30, 75, None, None),
        ],
    )


def test_rejected_retention_write_preserves_existing_rows(spark, warehouse, case):
    extend_dimension(warehouse, ITEM, case, DAY)
    assert (
        retention.store_retention(
            warehouse, retention.build_customer_retention(case, DAY)
        )
        == 2
    )

    with pytest.raises(ConstraintViolation, match="item 99"):
        retention.store_retention(
            warehouse,
            retention.build_customer_retention(orders(spark, {"item_id": 99}), DAY),
        )
    overflow_df = orders(spark, *[{"payment_amount": 10**12 - 1}] * 2)
    with pytest.raises(Exception, match="does not fit"):
        retention.store_retention(
            warehouse, retention.build_customer_retention(overflow_df, DAY)
        )
    assert_rows(warehouse.table(RETENTION).read("item_id"), [(10,), (20,)])


def test_item_delete_cascades_to_retention(spark, warehouse, case):
    extend_dimension(warehouse, ITEM, case, DAY)
    retention.store_retention(warehouse, retention.build_customer_retention(case, DAY))
    retention.delete_items(
        warehouse, make_int_df(spark, "item_id", zip([10, 99, None]))
    )
    assert_rows(warehouse.table(ITEMS).read(), [(20, "jam", DAY), (30, "oil", DAY)])
    assert_rows(
        warehouse.table(RETENTION).read(), [(0, 1, 1, "weekly", 1, 20, None, 60, 60)]
    )
