"""Check that each uploaded file is loaded or rejected in full, matching a sequential reference CSV parser.

All files, including their malformed lines, are synthetic test data.
"""

import csv
import io
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.builders import lines, write_text
from tests.comparing import assert_rows, raw_rows
from tests.snapshots import write_snapshot
from tillhouse.functions.csv_text import NULL_TOKENS
from tillhouse.schemas import ORDERS
from tillhouse.sources import uploads
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.queries import load_uploaded_orders
from tillhouse.streaming.queries import stream_uploaded_orders
from tillhouse.streaming.uploads import stage_uploads


def parse_typed_value(text, dtype):
    if text is None or text in NULL_TOKENS:
        return None
    if dtype == "string":
        return text
    if dtype == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return datetime.fromisoformat(text)
    if (
        dtype == "bigint"
        and re.fullmatch(r"[+-]?\d+(\.0)?", text, re.ASCII)
        and -(2**63) <= Decimal(text) < 2**63
    ):
        return int(Decimal(text))
    if dtype.startswith("decimal") and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)", text, re.ASCII
    ):
        if abs(Decimal(text)) < Decimal("999999999999.995"):
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    raise ValueError(text)


def parse_expected_orders(content):
    """Return the first order for each key in the file, or None if the file should be rejected."""
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(content, newline=""), strict=True)
        )
        first_order_by_key = {}
        for index, record in enumerate(records):
            fields = dict(
                reversed(
                    list(
                        zip(
                            header,
                            [*record, *[None] * (len(header) - len(record))],
                            strict=True,
                        )
                    )
                )
            )
            order = tuple(
                parse_typed_value({**ORDERS.defaults, **fields}.get(name), dtype)
                for name, dtype in ORDERS.columns.items()
            )
            first_order_by_key.setdefault(
                order[0] if "uniq_id" in header else index, order
            )
        return list(first_order_by_key.values())
    except (csv.Error, ValueError):
        return None


def get_expected_orders_by_file(snapshot_dir):
    lines_by_file = (
        raw_rows(snapshot_dir, "upload_lines")
        .sort_values("line_no")
        .groupby(["delivery_id", "file_path"])
    )
    return {
        file_key: parse_expected_orders("\n".join(file_lines.line_text))
        for file_key, file_lines in lines_by_file
    }


@pytest.fixture(scope="module", params=["realistic", "tangled", "empty"])
def folder(request, data_dir, empty_snapshot, tmp_path_factory):
    if request.param != "tangled":
        return (
            str(data_dir / "sf0.01") if request.param == "realistic" else empty_snapshot
        )
    rng = random.Random(1)
    fields = [
        "a",
        "b",
        "",
        'x"',
        '1" y',
        '""',
        '"\n"',
        '"a\n\n,b"',
        '"\r"',
        '",""\n""\n"',
        '"\n,"',
        '"',
        '"a"b',
    ]
    headers = [
        "uniq_id,status,",
        '\n\nstatus,"two\nlines",status',
        'uniq_id,"first_name",city_name',
        '"a"b',
        "",
    ]
    rows = []
    for file_index in range(150):
        records = (
            ",".join(rng.choices(fields, [*[9] * 11, 1, 1], k=rng.randint(1, 3)))
            for _ in range(8)
        )
        content = rng.choice(headers) + "".join(
            rng.choice(["\n", "\n", "\r", "\r\n"]) + record for record in records
        )
        file_key = (file_index // 2, f"a b+%/{file_index % 2}é.csv")
        rows += [
            (*file_key, line_index * 20_000 + 1, text)
            for line_index, text in enumerate(content.split("\n"))
        ]
    return write_snapshot(
        tmp_path_factory.mktemp("tangled"),
        {"upload_lines": [*rows, (999, "empty.csv", 1, "")]},
    )


def test_batch_load_matches_reference_parser(spark, as_if_large, folder):
    expected = []
    for file_key, orders in get_expected_orders_by_file(folder).items():
        rejection_rows = [(*file_key, "refused", *[None] * len(ORDERS.columns))]
        expected += (
            rejection_rows
            if orders is None
            else [(*file_key, "loaded", *order) for order in orders]
        )
    assert_rows(load_uploaded_orders(spark, folder), expected)


def test_streaming_keeps_first_record_per_key_across_files(spark, folder):
    first_order_by_key = {}
    for file_key, orders in sorted(get_expected_orders_by_file(folder).items()):
        for index, order in enumerate(orders or []):
            first_order_by_key.setdefault(
                order[0] or (file_key, index), (file_key[0], *order)
            )
    assert_rows(stream_uploaded_orders(spark, folder), first_order_by_key.values())


def test_store_uploads_records_rejection_reasons_and_is_idempotent(spark, warehouse):
    contents = [
        "quantity\n1\n1",
        "quantity\n1\nx\n1,2",
        "quantity\n1,2",
        'status\na\n"b\nc',
        "\n",
    ]
    validated_uploads = uploads.validate_upload_lines(
        lines(spark, *(("a.csv", content) for content in contents))
    )
    assert [uploads.store_uploads(warehouse, validated_uploads) for _ in range(2)] == [
        2,
        0,
    ]
    reasons = [
        "quantity does not fit bigint",
        "surplus fields",
        "broken quoting",
        "no header",
    ]
    assert_rows(
        warehouse.table(uploads.REJECTED_UPLOADS).read("delivery_id", "reason"),
        enumerate(reasons, 2),
    )


def test_stream_with_one_file_per_batch_continues_after_rejected_file(
    warehouse, tmp_path
):
    for delivery_id, content in enumerate(
        ['uniq_id\n"a', "uniq_id\na\nNA", "status,uniq_id\nx,b\ny,"]
    ):
        write_text(
            tmp_path / f"inbox/delivery_id={delivery_id}/file_path=shop%2Fa.csv/upload",
            content,
        )
    stage_uploads(
        warehouse, str(tmp_path / "inbox"), str(tmp_path / "state"), files_per_batch=1
    )
    staged_df = warehouse.table(uploads.UPLOADED_ORDERS).read(
        "delivery_id", "uniq_id", "status"
    )
    assert_rows(
        staged_df,
        [(1, "a", "shipped"), (1, None, "shipped"), (2, "b", "x"), (2, None, "y")],
    )
    assert_rows(
        warehouse.table(uploads.REJECTED_UPLOADS).read(),
        [(0, "shop/a.csv", "broken quoting")],
    )


@pytest.mark.parametrize(
    "ending", ["", '\n3,"d",e\n4,f"'], ids=["never closed", "broken before it closes"]
)
def test_unmatched_quote_does_not_consume_rest_of_large_file(spark, tmp_path, ending):
    path = write_text(tmp_path / "feed.csv", 'id,name\n1,"a' + "\n2,b" * 1000 + ending)
    assert read_records(spark, [path], whole_file_bytes=0).agg(
        F.max(length("value"))
    ).first()[0] == len("id,name")
