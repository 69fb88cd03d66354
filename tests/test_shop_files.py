"""Parsing raw shop files. All files, including their malformed lines, are synthetic test data."""

from datetime import date

from tests.builders import lines, write_text
from tests.comparing import assert_rows
from tillhouse.schemas import ORDERS, RESEARCH
from tillhouse.session import session_defaults
from tillhouse.sources.shop_files import (
    detect_header_drift,
    infer_types,
    parse_files,
    read_lines,
)

NORTH = "north/2025-01-27user_order_log.csv"
SOUTH = "south/2025-01-28user_order_log.csv"


def test_every_record_is_accepted_or_rejected_with_a_reason(spark):
    north_csv = 'quantity,uniq_id,promo,quantity\ntwo,a\n1,a,"x,1",9\n\n2,a\n"3,b\n4,c,,,surplus\n5\n6,NA\nquantity,uniq_id'
    lines_df = lines(
        spark,
        (NORTH, north_csv),
        (SOUTH, "status,quantity\n,7\n,7"),
        (NORTH, "quantity\n8"),
    )
    parsed = parse_files(lines_df, ORDERS)

    assert_rows(
        parsed.rejected().select("line_no", "reason"),
        [
            (2, "quantity does not fit bigint"),
            (6, "broken quoting"),
            (7, "surplus fields"),
            (10, "quantity does not fit bigint"),
        ],
    )
    assert_rows(parsed.accepted().select("quantity"), zip([1, 2, 5, 6, 7, 7]))
    assert_rows(
        parsed.unique().select("quantity", "status", "extras"),
        [
            (1, "shipped", {"promo": "x,1"}),
            (5, "shipped", {"promo": None}),
            (7, None, None),
            (7, None, None),
        ],
    )


def test_parse_files_filters_by_date_in_file_name(spark):
    lines_df = lines(
        spark,
        (NORTH, "date_time\n2025-01-28 10:00:00"),
        (SOUTH, "date_time\n2025-01-27 10:00:00"),
    )
    assert_rows(
        parse_files(lines_df, ORDERS, date(2025, 1, 28)).accepted().select("file_path"),
        [(SOUTH,)],
    )


def test_inferred_types_widen_across_files(spark):
    lines_df = lines(
        spark,
        (
            "north/customer_research.csv",
            "whole,wide,mixed,void\n1,1,1,NA\n-2,9223372036854775808,2.5",
        ),
        ("south/customer_research.csv", "mixed,whole\nmany,3\ntoo,many,fields"),
        ("west/customer_research.csv", "unused"),
    )
    assert_rows(
        infer_types(lines_df, [RESEARCH]).drop("feed"),
        [
            ("whole", "bigint", 3, 0),
            ("wide", "double", 2, 0),
            ("mixed", "string", 3, 0),
            ("void", "string", 0, 2),
            ("unused", "string", 0, 0),
        ],
    )


def test_header_drift_is_reported_for_every_delivery(spark):
    declared_header = ",".join(["id", *ORDERS.columns])
    drifted_csv = (
        declared_header.replace("id,uniq_id,date_time", 'date_time,"z,1",uniq_id,a')
        + "\n1\n\n2"
    )
    drift_df = detect_header_drift(
        lines(spark, (NORTH, declared_header), (NORTH, drifted_csv), (NORTH, "")),
        ORDERS,
    )
    expected = [
        (1, "", "", False, 0),
        (2, "id", "z,1,a", True, 2),
        (3, declared_header, "", False, 0),
    ]
    assert_rows(drift_df.drop("file_path"), expected)


def test_read_lines_numbers_lines_in_order_across_splits(spark, tmp_path):
    write_text(
        tmp_path / "a shop+co" / "long.csv",
        "".join(f"line {line_no}\r\n" for line_no in range(1, 501)),
    )
    write_text(tmp_path / "north" / "short.csv", "head\n\nlast")
    expected = [
        ("a shop+co/long.csv", line_no, f"line {line_no}") for line_no in range(1, 501)
    ]
    expected += [
        ("north/short.csv", 1, "head"),
        ("north/short.csv", 2, ""),
        ("north/short.csv", 3, "last"),
    ]
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_rows(read_lines(spark, str(tmp_path)).drop("delivery_id"), expected)
