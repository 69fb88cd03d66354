"""Daily loads, upserts and deletes on a staging table."""

from datetime import date, datetime

import pytest

from tests.builders import orders
from tests.comparing import assert_rows, collect_rows
from tillhouse.operators.joins import union_by_name
from tillhouse.reports.sales import match_refunds
from tillhouse.schemas import ORDERS
from tillhouse.staging.cleaning import clean_delivery
from tillhouse.staging.increments import LOADED, SKIPPED, DayLoadResult, replace_day
from tillhouse.staging.maintenance import delete_range, merge_increments, read_log

DAY = date(2024, 1, 3)
STAGED = {
    "before": "2024-01-02 23:59:59",
    "midnight": "2024-01-03",
    "evening": "2024-01-03 20:00",
    "undated": None,
}


def batch(spark, timestamps_by_key: dict, day: date | None = DAY, **overrides):
    rows = (
        {"uniq_id": key, "date_time": timestamp, **overrides}
        for key, timestamp in timestamps_by_key.items()
    )
    return clean_delivery(ORDERS, orders(spark, *rows), day)


@pytest.fixture
def staging(spark, warehouse):
    table = warehouse.table(ORDERS.staging)
    table.append(batch(spark, STAGED, day=None))
    return table


def test_replace_day_overwrites_partition_and_appends_other_rows(spark, staging):
    batch_df = batch(
        spark, {"evening": "2024-01-03 21:00", "late": "2024-01-02", "timeless": None}
    )
    assert replace_day(staging, batch_df, DAY) == DayLoadResult(
        ORDERS.name, DAY, LOADED, 3, 2, 5
    )
    loaded_rows = collect_rows(staging.read())
    assert_rows(
        staging.read("uniq_id"),
        zip(["before", "undated", "evening", "late", "timeless"]),
    )

    replace_day(staging, batch_df, DAY)
    assert collect_rows(staging.read()) == loaded_rows


@pytest.mark.parametrize("key", ["before", "undated"])
def test_batch_is_skipped_when_key_exists_in_another_partition(spark, staging, key):
    batch_df = batch(spark, {key: "2024-01-03", "new": "2024-01-03"})
    assert replace_day(staging, batch_df, DAY) == DayLoadResult(
        ORDERS.name, DAY, SKIPPED, 2, 0, 4
    )
    assert_rows(staging.read("uniq_id"), zip(STAGED))


def test_rerun_does_not_duplicate_late_row_with_null_key(spark, staging):
    for _ in range(2):
        result = replace_day(
            staging, batch(spark, {None: "2024-01-01", "new": "2024-01-03"}), DAY
        )
        assert (result.outcome, result.staged_rows) == (LOADED, 4)
        assert_rows(staging.read("uniq_id"), zip(["before", "undated", None, "new"]))


def test_empty_batch_clears_target_partition(spark, staging):
    replace_day(staging, batch(spark, {}), DAY)
    assert_rows(staging.read("uniq_id"), zip(["before", "undated"]))


def test_merge_is_idempotent_and_incremental(spark, staging):
    next_day = date(2024, 1, 4)
    first_df = batch(
        spark, {"before": "2024-01-03", "undated": "2024-01-03", None: None}, quantity=2
    )
    second_df = batch(
        spark,
        {"before": None, "new": "2024-01-04", None: None},
        next_day,
        quantity=None,
    )
    for batches in (
        [first_df],
        [first_df, second_df],
        [first_df, second_df],
        [first_df],
    ):
        merge_increments(staging, union_by_name(batches))
    assert_rows(
        staging.read("uniq_id", "quantity", "business_date", "loaded_on", "versions"),
        [
            ("midnight", 1, DAY, None, None),
            ("evening", 1, DAY, None, None),
            ("undated", 2, DAY, DAY, 2),
            ("before", None, None, next_day, 3),
            ("new", None, next_day, next_day, 1),
            (None, 2, None, DAY, None),
            (None, None, None, next_day, None),
        ],
    )


@pytest.mark.parametrize(
    ("start", "end", "left"),
    [
        (DAY, DAY, ["before", "undated"]),
        (datetime(2024, 1, 3), datetime(2024, 1, 3), ["before", "evening", "undated"]),
        (date(2024, 1, 1), datetime(2024, 1, 3, 19), ["evening", "undated"]),
        (datetime(2024, 1, 3, 20), date(2024, 1, 9), ["before", "midnight", "undated"]),
    ],
)
def test_delete_range_is_idempotent(staging, start, end, left):
    for _ in range(2):
        delete_range(staging, start, end)
        assert_rows(staging.read("uniq_id"), zip(left))


def test_reports_run_on_staging_table(spark, staging):
    staging.append(batch(spark, {"refund": "2024-01-03 12:00"}, status="refunded"))
    assert_rows(
        match_refunds(read_log(staging)).select("refund_key", "sale_key"),
        [("refund", "midnight")],
    )
