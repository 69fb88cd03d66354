"""Test column expressions for order amounts, date arithmetic and CSV parsing."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, transform

from tests.builders import make_df, orders
from tillhouse.functions import csv_text, dates
from tillhouse.functions.orders import relabel_status, signed_amount


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, {"x": data_type}, [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_negates_and_relabels_only_exact_refunded_status(spark):
    statuses = ["refunded", "Refunded", "refunded ", "", None]
    orders_df = orders(
        spark, *({"status": status, "payment_amount": -5} for status in statuses)
    )
    assert [
        tuple(row)
        for row in orders_df.select(signed_amount(), relabel_status()).collect()
    ] == [
        (5, "shipped"),
        *((-5, status) for status in statuses[1:]),
    ]


def test_iso_weeks_at_year_boundary(spark):
    days = ["2021-01-03", "2023-12-31", "2024-12-30"]
    assert evaluate(spark, "date", days, dates.iso_week("x")) == [53, 52, 1]
    assert evaluate(spark, "date", days, dates.iso_year("x")) == [2020, 2023, 2025]
    assert evaluate(spark, "date", days, dates.date_key("x")) == [
        20210103,
        20231231,
        20241230,
    ]


def test_date_bounds_cover_full_day_and_timestamp_bounds_are_exact(spark):
    timestamps = [
        "2024-01-02 23:59:59.999999",
        "2024-01-03",
        "2024-01-03 23:59:59.999999",
        "2024-01-04",
        None,
    ]
    day = date(2024, 1, 3)
    midnight = datetime(2024, 1, 3)
    assert evaluate(spark, "timestamp_ntz", timestamps, dates.is_on_day(day, "x")) == [
        False,
        True,
        True,
        False,
        None,
    ]
    is_at_midnight = dates.in_range(midnight, midnight, "x")
    assert evaluate(spark, "timestamp_ntz", timestamps, is_at_midnight) == [
        False,
        True,
        False,
        False,
        None,
    ]


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    assert evaluate(
        spark, "timestamp_ntz", ["2024-10-06 02:15"], dates.hour_start("x")
    ) == [datetime(2024, 10, 6, 2)]


def test_time_buckets_have_uniform_width_across_epoch(spark):
    timestamps = [
        "1969-12-31 23:29:59",
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
        "1970-01-01 00:30",
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, dates.time_bucket("x", 30)) == [
        -2,
        -1,
        0,
        1,
    ]


def test_days_between_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        dates.days_between(date(2024, 1, 2), date(2024, 1, 1))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a", \\é', max_size=5), min_size=1, max_size=5),
        min_size=30,
        max_size=30,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    fields = transform(csv_text.split_fields(col("x")), csv_text.unquote)
    assert evaluate(spark, "string", buffer.getvalue().splitlines(), fields) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Deliberately malformed synthetic lines.
    malformed_lines = ['"open,b', 'in"side', '"closed"early', 'a, "spaced"', '"""']
    assert evaluate(
        spark, "string", malformed_lines, csv_text.split_fields(col("x"))
    ) == [None] * len(malformed_lines)


def test_split_fields_handles_long_lines_without_stack_overflow(spark):
    long_lines = ['"' + 'a""' * 100_000 + '",b', ",".join(['"a"'] * 50_000)]
    assert evaluate(
        spark, "string", long_lines, size(csv_text.split_fields(col("x")))
    ) == [2, 50_000]


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            "bigint",
            {"3": 3, "-3.0": -3, "+007": 7},
            ["3.5", "3.", " 3", "3\n", "1e3", "9223372036854775808"],
        ),
        (
            "decimal(14,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["1,5", "1e3", "999999999999.995"],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01",
                "2024-01-01T00:00:00",
            ],
        ),
    ],
)
def test_cells_are_parsed_strictly(spark, kind, fitting, unfit):
    parsed = evaluate(
        spark, "string", [*fitting, *unfit], csv_text.parse_cell(col("x"), kind)
    )
    assert parsed == [*fitting.values(), *[None] * len(unfit)]
