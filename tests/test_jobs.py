"""End-to-end job tests covering input validation, failure recovery and idempotency.

The CSV files, including their corrupt lines, are synthetic test data.
"""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import udf

from tests.builders import lines, write_text
from tests.comparing import assert_rows, collect_rows
from tests.snapshots import INCREMENT_DAYS, generate_edge_case_tables, write_snapshot
from tillhouse.functions.dates import days_between
from tillhouse.plans import backfill, queries, shops
from tillhouse.plans.daily import run_daily
from tillhouse.plans.full_load import FeedLoad, run_checked_load, run_initial_load
from tillhouse.schemas import (
    ACTIVITY,
    AUDIT,
    CITIES,
    CUSTOMERS,
    DAILY_FEEDS,
    ITEMS,
    ORDERS,
    RESEARCH,
    RETENTION,
    SALES,
)
from tillhouse.sources import queries as source_queries
from tillhouse.sources.feeds import Landing, MissingFeedError
from tillhouse.sources.shop_files import QUARANTINE
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.staging.increments import LOADED, MISSING, SKIPPED
from tillhouse.streaming.landing import LandingZone

FIRST, LAST = date(2024, 1, 1), date(2024, 1, 3)
HEADER = "uniq_id,date_time,customer_id,first_name,city_id,item_id,payment_amount\n"
EXPORT = """\
old,2023-12-01 10:00:00,1,Ana,1,10,5
wiped at once,2024-01-01 10:00:00,2,Bo,2,20,5
wiped later,2024-01-03 10:00:00,3,Cy,3,30,5
"""
INCREMENTS = {
    date(
        2024, 1, 1
    ): "a,2024-01-01 11:00:00,4,Di,1,10,5\nahead,2024-01-03 11:00:00,5,Ed,1,50,5\n",
    date(2024, 1, 2): "wiped later,2024-01-02 11:00:00,6,Flo,6,60,5\n",
    date(2024, 1, 3): (
        "ahead,2024-01-03 12:00:00,4,Dinah,9,10,7\n,2024-01-01 12:00:00,7,Gus,7,10,5\nlate,,8,Hal,1,10,5\n"
    ),
}
COMPARED_TABLES = [
    *(feed.staging for feed in DAILY_FEEDS),
    CITIES,
    ITEMS,
    CUSTOMERS,
    SALES,
    RETENTION,
]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedJobFailure


def collect_table_rows(warehouse, specs=COMPARED_TABLES):
    return {spec.name: collect_rows(warehouse.table(spec).read()) for spec in specs}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    landing = Landing(spark, str(tmp_path_factory.mktemp("landing")))
    write_text(landing.export_path(ORDERS), HEADER + EXPORT)
    for day, records in INCREMENTS.items():
        write_text(landing.increment_path(ORDERS, day), HEADER + records)
        write_text(
            landing.increment_path(RESEARCH, day), "segment,amount\nyoung,1\nyoung,1\n"
        )
        csv_with_ids = (
            f"id,uniq_id,date_time,item_id\n2,{day},{day},2\n1,{day},{day},1\n"
        )
        csv_without_ids = f"item_id,promo,uniq_id\n3,x,{day}\n4,y,{day}\n"
        write_text(
            landing.increment_path(ACTIVITY, day),
            csv_without_ids if day == LAST else csv_with_ids,
        )
    return landing


@pytest.fixture(scope="module")
def day_by_day(spark, delivered):
    """Run the daily job in date order and return the warehouse, load results and table rows."""
    warehouse = Warehouse.temporary(spark)
    run_initial_load(warehouse, delivered, [ORDERS])
    loads = [
        load
        for day in days_between(FIRST, LAST)
        for load in run_daily(warehouse, delivered, day).loads
    ]
    return warehouse, sorted(loads), collect_table_rows(warehouse)


def test_daily_runs_keep_first_seen_dimension_members_and_latest_day_facts(day_by_day):
    warehouse, loads, _ = day_by_day
    assert [load.outcome for load in loads if load.table_name == ORDERS.name] == [
        LOADED,
        SKIPPED,
        LOADED,
    ]
    assert_rows(
        warehouse.table(ORDERS.staging).read("uniq_id"),
        zip(["old", "a", "ahead", None, "late"]),
    )
    assert_rows(warehouse.table(ACTIVITY.staging).read("item_id"), zip([1, 1, 3]))
    assert_rows(
        warehouse.table(CUSTOMERS).read("first_name", "city_id", "added_on"),
        [
            ("Ana", 1, FIRST),
            ("Cy", 3, FIRST),
            ("Di", 1, FIRST),
            ("Ed", 1, FIRST),
            ("Gus", 7, LAST),
            ("Hal", 1, LAST),
        ],
    )
    assert_rows(warehouse.table(SALES).read(), [(None, 10, 4, 9, None, 7, "shipped")])
    assert_rows(
        warehouse.table(RETENTION).read(), [(0, 1, 0, "weekly", 1, 10, None, 14, None)]
    )


def test_daily_run_is_idempotent(delivered, day_by_day):
    warehouse, _, expected_tables = day_by_day
    run_daily(warehouse, delivered, LAST)
    assert collect_table_rows(warehouse) == expected_tables


@pytest.mark.parametrize(
    "stop_at",
    [None, (Table, "append_missing"), (backfill, "rebuild_facts")],
    ids=["undisturbed", "stopped within staging", "stopped after staging"],
)
def test_backfill_matches_daily_runs(
    warehouse, delivered, day_by_day, monkeypatch, stop_at
):
    _, expected_loads, expected_tables = day_by_day
    run_initial_load(warehouse, delivered, [ORDERS])
    if stop_at:
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(*stop_at, stop)
            backfill.run_backfill(warehouse, delivered, FIRST, LAST)
    for _ in range(2):
        assert (
            backfill.run_backfill(warehouse, delivered, FIRST, LAST).loads
            == expected_loads
        )
    assert collect_table_rows(warehouse) == expected_tables


def test_restarted_backfill_fails_if_planned_files_are_missing(
    warehouse, delivered, landing, monkeypatch
):
    monkeypatch.setattr(backfill, "extend_dimension_by_day", stop)
    with pytest.raises(SimulatedJobFailure):
        backfill.run_backfill(warehouse, delivered, FIRST, FIRST)
    with pytest.raises(MissingFeedError):
        backfill.run_backfill(warehouse, landing, FIRST, FIRST)


def test_backfill_skips_missing_days(warehouse, landing):
    write_text(landing.increment_path(ORDERS, FIRST), HEADER)
    write_text(landing.increment_path(ORDERS, LAST), HEADER + INCREMENTS[LAST])
    loads = backfill.run_backfill(warehouse, landing, FIRST, LAST).loads
    assert [
        (load.table_name, load.business_date)
        for load in loads
        if load.outcome != MISSING
    ] == [(ORDERS.name, LAST)]


def test_backfill_rerun_loads_late_arriving_file(warehouse, landing):
    write_text(landing.increment_path(RESEARCH, LAST), "amount\n3\n")
    backfill.run_backfill(warehouse, landing, FIRST, LAST)
    write_text(landing.increment_path(RESEARCH, FIRST), "amount\n1\n")
    assert backfill.run_backfill(warehouse, landing, FIRST, LAST).mart_rows
    assert not backfill.run_backfill(warehouse, landing, FIRST, LAST).mart_rows
    assert_rows(
        warehouse.table(RESEARCH.staging).read("amount", "business_date"),
        [(1, FIRST), (3, LAST)],
    )


@pytest.mark.parametrize(
    ("research", "complaint"),
    [
        (None, "has not arrived"),
        ("amount\nlots\n", "does not fit"),
        ('amount,segment\n1,"a\n2,b\n3,c\n', "Malformed"),
    ],
)
def test_missing_or_invalid_increment_fails_daily_run_before_any_write(
    warehouse, landing, research, complaint
):
    write_text(landing.increment_path(ORDERS, FIRST), HEADER + INCREMENTS[FIRST])
    write_text(landing.increment_path(ACTIVITY, FIRST), "uniq_id\na\n")
    if research:
        write_text(landing.increment_path(RESEARCH, FIRST), research)
    with pytest.raises(Exception, match=complaint):
        run_daily(warehouse, landing, FIRST)
    assert not any(collect_table_rows(warehouse).values())


def test_full_export_is_parsed_once_and_daily_run_scans_history_three_times(
    spark, warehouse, delivered, monkeypatch
):
    scan_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_scan(key):
        scan_count.add(key == "old")
        return True

    def with_scan_counter(read):
        return lambda *args: (
            df.filter(count_scan("uniq_id"))
            if "uniq_id" in (df := read(*args)).columns
            else df
        )

    monkeypatch.setattr(Landing, "read_export", with_scan_counter(Landing.read_export))
    run_initial_load(warehouse, delivered, [ORDERS])
    assert scan_count.value == 1
    monkeypatch.setattr(Table, "read", with_scan_counter(Table.read))
    run_daily(warehouse, delivered, FIRST)
    assert scan_count.value == 1 + 3


def test_missing_export_fails_initial_load_before_any_write(warehouse, delivered):
    with pytest.raises(MissingFeedError):
        run_initial_load(warehouse, delivered)
    assert warehouse.table(ORDERS.staging).read().isEmpty()


def test_failed_quality_check_fails_run_but_keeps_loaded_rows(warehouse, landing):
    write_text(landing.export_path(ORDERS, FIRST), HEADER + EXPORT + EXPORT)
    write_text(
        landing.export_path(ACTIVITY, FIRST), "uniq_id,customer_id\na,1\nb,2\nc,\n"
    )
    run = run_checked_load(
        warehouse, landing, FIRST, expected_customers=2, tolerance=Decimal("0.5")
    )

    assert run.loads == [FeedLoad(ORDERS.name, 6, 3), FeedLoad(ACTIVITY.name, 3, 3)]
    assert run.failed
    assert run.failures == [
        (RESEARCH.name, "file_sensor"),
        (ACTIVITY.name, "user_activity_log_isNull"),
    ]
    assert_rows(warehouse.table(AUDIT).read("datetime"), [(datetime(2024, 1, 1),)] * 7)
    assert warehouse.table(ACTIVITY.staging).read().count() == 3


def test_shop_files_load_exactly_once_across_reruns_and_failures(
    spark, warehouse, tmp_path, monkeypatch
):
    zone = LandingZone(spark, str(tmp_path))
    monday_files = [
        (
            "north/2024-01-01user_order_log.csv",
            HEADER + "a,2024-01-01 10:00:00,1,Ana,1,10,5\n,,2,Bo,1,10,5\nb,soon",
        ),
        ("south/2024-01-01user_order_log.csv", "customer_id,uniq_id\n8,a\n3,"),
        ("north/2024-01-01customer_research.csv", "amount\n1\n1"),
    ]
    wednesday_files = [
        ("north/2024-01-01user_order_log.csv", HEADER + "sent again,,9,Zed,1,10,5"),
        (
            "north/2024-01-03user_order_log.csv",
            HEADER + "a,,9,Zed,1,10,5\nc,2024-01-03 10:00:00,1,Ana,1,10,7",
        ),
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(shops, "refresh_mart", stop)
        shops.run_shop_files(warehouse, zone, lines(spark, *monday_files))
    assert (
        shops.run_shop_files(
            warehouse, zone, lines(spark, *monday_files, *wednesday_files)
        )[ORDERS.name]
        == 1
    )
    assert not any(
        shops.run_shop_files(
            warehouse, zone, lines(spark, *monday_files, *wednesday_files)
        ).values()
    )

    staged_df = warehouse.table(ORDERS.staging).read("uniq_id", "customer_id")
    assert_rows(staged_df, [("a", 1), (None, 2), (None, 3), ("c", 1)])
    assert_rows(
        warehouse.table(RESEARCH.staging).read("amount", "business_date"),
        [(1, FIRST)] * 2,
    )
    assert_rows(
        warehouse.table(QUARANTINE).read("line_no", "line_text"), [(4, "b,soon")]
    )
    assert_rows(warehouse.table(CUSTOMERS).read("customer_id"), zip([1, 2, 3]))
    assert_rows(
        warehouse.table(SALES).read("date_id", "payment_amount"), [(20240103, 7)]
    )
    assert_rows(
        warehouse.table(RETENTION).read(), [(0, 1, 0, "weekly", 1, 10, None, 14, None)]
    )
    assert zone.lines().count() == 13


def test_restarted_shop_run_does_not_duplicate_audit_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    lines_df = lines(
        spark,
        *(
            (f"{shop}/2024-01-01user_order_log.csv", "uniq_id\na")
            for shop in ("north", "south")
        ),
    )
    monkeypatch.setattr(shops, "extend_calendar", stop)
    for _ in range(2):
        with pytest.raises(SimulatedJobFailure):
            shops.run_shop_files(warehouse, LandingZone(spark, str(tmp_path)), lines_df)
        assert warehouse.table(AUDIT).read().count() == 2 + 2 * len(DAILY_FEEDS)


def test_shop_load_reconciles_with_source_order_lines(spark, awkward_snapshot):
    parsed = source_queries.read_order_files(spark, awkward_snapshot).collect()
    staged = {}
    for row in sorted(
        parsed,
        key=lambda row: (row.file_path.rpartition("/")[2], row.file_path, row.line_no),
    ):
        staged.setdefault(row.uniq_id or (row.file_path, row.line_no), row)
    last_day_rows = [
        row
        for row in staged.values()
        if row.date_time and row.date_time.date() == INCREMENT_DAYS[-1]
    ]

    report = {
        row.table_name: row
        for row in queries.shop_files_to_mart(spark, awkward_snapshot).collect()
    }
    assert report[ORDERS.name].row_count == len(staged)
    assert report[ORDERS.name].amount_total == sum(
        row.payment_amount or 0 for row in staged.values()
    )
    assert report[SALES.name].row_count == len(last_day_rows) > 0


def test_backfill_adds_same_customers_as_reference_daily_loop(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2) | {"d_customer": [(1, "Ana", "Ames", 1)]}
    tables[ORDERS.name] = tables[ORDERS.name][:25]

    def deduplicate_by_key(rows):
        return list(
            {
                row["uniq_id"]: row for row in sorted(rows, key=lambda row: -row["id"])
            }.values()
        )

    staged, expected = deduplicate_by_key(tables[ORDERS.name]), []
    for day in INCREMENT_DAYS:
        batch = deduplicate_by_key(
            row for row in tables[ORDERS.increment_name] if row["business_date"] == day
        )
        retained_rows = [
            row
            for row in staged
            if not row["date_time"] or row["date_time"].date() != day
        ]
        if batch and not {row["uniq_id"] for row in batch} & {
            row["uniq_id"] for row in retained_rows
        } - {None}:
            staged = retained_rows + batch
        excluded_ids, cities = {
            None,
            1,
            *(customer[0] for customer in expected),
        }, defaultdict(set)
        for row in staged:
            if row["customer_id"] not in excluded_ids:
                cities[row["customer_id"], row["first_name"], row["last_name"]].add(
                    row["city_id"]
                )
        expected += [
            (*customer, max(city_ids - {None}, default=None), day)
            for customer, city_ids in cities.items()
        ]

    assert len({customer[-1] for customer in expected}) > 1
    assert_rows(
        queries.backfill_new_customers(spark, write_snapshot(tmp_path, tables)),
        expected,
    )
