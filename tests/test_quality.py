"""Data quality checks and the audit log."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, make_int_df
from tests.comparing import assert_rows
from tillhouse.functions.dates import run_timestamp
from tillhouse.quality import audit, checks
from tillhouse.schemas import AUDIT
from tillhouse.session import create_single_row_df
from tillhouse.sources.snapshot import TABLES


@pytest.mark.parametrize(
    ("customers", "nulls", "distinct"),
    [
        ([], (0, 0), (0, 1)),
        ([1, 2, None], (1, 1), (2, 1)),
        ([1, 2, 3, 3], (0, 0), (3, 0)),
        (range(4), (0, 0), (4, 1)),
    ],
)
def test_checks_report_observed_value_and_result(spark, customers, nulls, distinct):
    log_df = make_int_df(spark, "customer_id", zip(customers))
    assert_rows(
        checks.run_checks(
            log_df, "log", [checks.not_null_check("log"), checks.distinct_count("log")]
        ),
        [("log", "log_isNull", *nulls), ("log", "check_row_count_log", *distinct)],
    )


def test_tolerance_bounds_are_exact_and_inclusive(spark):
    cases = [
        (63, 70, True),
        (62, 70, False),
        (77, 70, True),
        (78, 70, False),
        (0, 0, True),
        (1, 0, False),
    ]
    in_tolerance = checks.within_tolerance(
        col("observed"), col("expected"), Decimal("0.1")
    )
    assert_rows(
        make_int_df(spark, "observed expected", cases).select("*", in_tolerance), cases
    )


def test_check_truthy_fails_on_falsy_values_or_empty_input(spark):
    truthy = {
        "one": -1,
        "cent": Decimal("0.01"),
        "yes": True,
        "zero_text": "0",
        "day": date(1970, 1, 1),
        "list": [0],
    }
    falsy = {
        "zero": 0,
        "no_cents": Decimal("0.00"),
        "no": False,
        "blank": "",
        "nothing": None,
        "no_list": [],
    }
    metrics_df = create_single_row_df(spark).withColumns(
        {name: lit(value) for name, value in (truthy | falsy).items()}
    )
    columns_by_check = {"all": list(truthy)} | {name: [*truthy, name] for name in falsy}
    assert_rows(
        checks.check_truthy(metrics_df, columns_by_check),
        [("all", 0), *((name, 1) for name in falsy)],
    )
    assert_rows(
        checks.check_truthy(metrics_df.limit(0), {"all": list(truthy)}), [("all", 1)]
    )


def test_passed_and_failed_checks_are_logged_to_audit_table(spark, warehouse):
    log_df = make_int_df(spark, "customer_id", [(1,)])
    results_df = checks.run_checks(
        log_df, "log", [checks.not_null_check("log"), checks.distinct_count("log")]
    )
    audit.log_checks(warehouse, results_df, run_timestamp(date(2024, 1, 3)))

    failure = ("log", "check_row_count_log", datetime(2024, 1, 3), 1)
    assert_rows(
        warehouse.table(AUDIT).read(),
        [("log", "log_isNull", datetime(2024, 1, 3), 0), failure],
    )
    assert_rows(audit.failed_checks(warehouse.table(AUDIT).read()), [failure])


def test_import_outcomes_stores_valid_rows_and_returns_rejected_rows(spark, warehouse):
    valid_rows = [
        ("t" * 255 + "  ", None, None, 0),
        ("t", "é" * 255, None, 0.5),
        (None, None, None, None),
    ]
    invalid_rows = [
        ("t", "c", None, 1.01),
        ("t", "c" * 256, None, 1),
        ("t" * 256, "c", None, -1),
    ]
    rejected_df = audit.import_outcomes(
        warehouse, make_df(spark, TABLES[AUDIT.name], valid_rows + invalid_rows)
    )
    assert_rows(
        rejected_df.select("bad_result", "bad_length"),
        [(True, False), (False, True), (True, True)],
    )
    assert_rows(warehouse.table(AUDIT).read("dq_check_result"), zip([0, 0.5, None]))


def test_failure_streaks_ignore_days_without_outcomes(spark):
    outcomes = [(1, 1), (1, 0), (2, 0.5), (4, 1), (6, 0), (7, 0), (8, 1)]
    audit_df = make_df(
        spark,
        TABLES[AUDIT.name],
        [("t", "c", datetime(2024, 1, day), result) for day, result in outcomes],
    )
    assert_rows(
        audit.find_failure_streaks(audit_df),
        [
            ("t", "c", date(2024, 1, 1), date(2024, 1, 4), 2, date(2024, 1, 6)),
            ("t", "c", date(2024, 1, 8), date(2024, 1, 8), 1, None),
        ],
    )
