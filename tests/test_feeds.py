"""Test reading, writing and landing CSV feeds with headers, and publishing to a database."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import orders, write_text
from tests.comparing import assert_rows, collect_rows
from tillhouse.schemas import ORDERS, RESEARCH
from tillhouse.session import session_defaults
from tillhouse.sources import csv_records, storage
from tillhouse.sources.csv_records import CHUNK_BYTES
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import MissingFeedError, read_feed, write_feed
from tillhouse.staging.cleaning import clean_delivery, deduplicate_by_key

EDGE_CASE_STRINGS = [
    "",
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\x00",
    "\ufeff",
    "e\u0301",
    "NA",
    "\U0001d400",
]

parametrize_chunk_limit = pytest.mark.parametrize(
    "limit", [CHUNK_BYTES, 0], ids=["read whole", "split"]
)


@parametrize_chunk_limit
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, as_if_large, limit):
    texts = [
        None,
        "x" * 100_000,
        *{"".join(parts) for parts in product(EDGE_CASE_STRINGS, repeat=3)},
    ]
    orders_df = orders(
        spark,
        *({"uniq_id": text, "first_name": text, "status": text} for text in texts),
    ).drop("id")
    write_feed(orders_df, str(tmp_path / "feed.csv"))
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        result_df = read_feed(
            spark,
            str(tmp_path / "feed.csv"),
            ORDERS.columns,
            null_tokens=(),
            whole_file_bytes=limit,
        )
        assert collect_rows(result_df, *orders_df.columns) == collect_rows(orders_df)


def test_round_trip_preserves_extreme_values(spark, tmp_path):
    orders_df = orders(
        spark,
        {
            "date_time": datetime.min,
            "quantity": -(2**63),
            "payment_amount": "-999999999999.99",
        },
        {"date_time": datetime.max, "quantity": 2**63 - 1, "payment_amount": 0},
        {"date_time": "2024-10-06 02:15:00.000001"},
        dict.fromkeys(["id", *ORDERS.columns]),
    )
    write_feed(orders_df, str(tmp_path / "feed.csv"))
    assert collect_rows(
        read_feed(spark, str(tmp_path / "feed.csv"), dict(orders_df.dtypes))
    ) == collect_rows(orders_df)


def test_resolves_columns_by_name_and_keeps_unknown_columns_in_extras(landing):
    write_text(
        landing.export_path(RESEARCH),
        "amount,promo.code,city_id,id\n1.005,X1,3.0,7\nNA,,N/A,8\n",
    )
    cleaned_df = clean_delivery(RESEARCH, landing.read_export(RESEARCH))
    assert [
        (row.segment, row.city_id, str(row.amount), row.extras)
        for row in cleaned_df.collect()
    ] == [
        (None, 3, "1.01", {"promo.code": "X1"}),
        (None, None, "None", {"promo.code": None}),
    ]


@parametrize_chunk_limit
def test_strips_crlf_line_endings_and_bom(spark, tmp_path, limit):
    path = write_text(
        tmp_path / "feed.csv", '\ufeffcity_id,segment\r\n1,young\r\n\r\n2,"old"\r\n'
    )
    assert_rows(
        read_feed(spark, path, RESEARCH.columns, whole_file_bytes=limit),
        [(1, "young"), (2, "old")],
    )


@parametrize_chunk_limit
def test_read_fails_on_mismatched_part_file_headers(spark, tmp_path, limit):
    write_text(tmp_path / "one.csv", "city_id,amount\n1,2\n")
    write_text(tmp_path / "other.csv", "amount,city_id\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_feed(
            spark, str(tmp_path), RESEARCH.columns, whole_file_bytes=limit
        ).collect()


def test_infers_schema_when_not_provided(spark, tmp_path):
    df = read_feed(spark, write_text(tmp_path / "feed.csv", "a,b,c\n1,1.5,x\n,NA,\n"))
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]
    assert_rows(df, [(1, 1.5, "x"), (None, None, None)])


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        (
            'city_id,segment\n1,TV 32" wide\n2,"a\nb"\n3,c"',
            [(1, 'TV 32" wide'), (2, "a\nb"), (3, 'c"')],
        ),
        ("\n\r\ncity_id,segment\n1\n2,b\n", [(1, None), (2, "b")]),
        (
            'city_id,segment\r1,"a\rb\nc"\r2,b\n3,c',
            [(1, "a\rb\nc"), (2, "b"), (3, "c")],
        ),
        (',City_id,city_id,"two\nlines",city_id\nw,x,1,y,z', [("w", "x", 1, "y", "z")]),
    ],
    ids=[
        "quotes in bare fields",
        "blank lines and a short record",
        "lines ended by CR",
        "awkward names",
    ],
)
@parametrize_chunk_limit
def test_whole_file_and_split_reads_parse_identically(
    spark, tmp_path, content, rows, limit
):
    path = write_text(tmp_path / "a feed.csv", content)
    assert_rows(read_feed(spark, path, RESEARCH.columns, whole_file_bytes=limit), rows)


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("two,x", "city_id does not fit"),
        *((record, "Malformed") for record in ("1,x,y", '1,"a\n2,b\n3,c', '1,"a"b')),
    ],
)
@parametrize_chunk_limit
def test_read_fails_on_malformed_record(spark, tmp_path, record, complaint, limit):
    # Deliberately malformed synthetic records.
    path = write_text(tmp_path / "feed.csv", f"city_id,segment\n{record}\n")
    with pytest.raises(Exception, match=complaint):
        read_feed(spark, path, RESEARCH.columns, whole_file_bytes=limit).collect()


def test_deduplication_without_ids_keeps_first_row_in_file_across_splits(
    spark, tmp_path, as_if_large
):
    records = [f"k{i % 50},{i}" for i in range(2000)]
    path = write_text(tmp_path / "feed.csv", "\n".join(["uniq_id,quantity", *records]))
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_feed(
            spark, path, ORDERS.columns, whole_file_bytes=0, with_position=True
        )
        assert df.select(spark_partition_id()).distinct().count() >= 4
        assert_rows(deduplicate_by_key(df).select("quantity"), zip(range(50)))


def test_split_read_avoids_full_materialization_and_tolerates_split_size_change(
    spark, tmp_path, monkeypatch
):
    rows = [(i, "plain" if i % 500 else "one\n2,two\nthree") for i in range(3000)]
    path = write_text(
        tmp_path / "feed.csv",
        "city_id,segment\n" + "".join(f'{city},"{text}"\n' for city, text in rows),
    )
    materialized_dfs = []
    original_materialize = csv_records.materialize_as_table

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_records, "materialize_as_table", materialize_spy)
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        result_df = read_feed(spark, path, RESEARCH.columns, whole_file_bytes=0)
    assert_rows(result_df, rows)
    assert sum(df.count() for df in materialized_dfs) < len(rows) / 10


def test_status_defaults_only_when_column_is_missing(spark):
    orders_df = orders(spark, {"status": None})
    assert_rows(clean_delivery(ORDERS, orders_df).select("status"), [(None,)])
    assert_rows(
        clean_delivery(ORDERS, orders_df.drop("status")).select("status"),
        [("shipped",)],
    )


def test_land_does_not_overwrite_existing_file(spark, landing):
    path = landing.export_path(ORDERS, date(2024, 1, 3))
    assert path.endswith("/2024-01-03user_order_log.csv")
    assert landing.land(orders(spark, {"quantity": 1}), path)
    assert not landing.land(orders(spark, {"quantity": 2}), path)
    assert_rows(
        landing.read_export(ORDERS, date(2024, 1, 3)).select("quantity"), [(1,)]
    )


def test_interrupted_write_is_not_committed(spark, tmp_path):
    def fail_midway(temp_dir):
        write_text(f"{temp_dir}/part-0", "half")
        raise InterruptedError

    path = str(tmp_path / "output")
    with pytest.raises(InterruptedError):
        storage.write_if_absent(spark, path, fail_midway)
    assert storage.write_if_absent(
        spark, path, lambda temp_dir: write_text(f"{temp_dir}/part-1", "whole")
    )
    assert storage.list_folder(spark, path) == ["part-1"]


def test_missing_or_zero_byte_file_raises_missing_feed_error(landing):
    write_text(landing.export_path(RESEARCH), "")
    for feed in (ORDERS, RESEARCH):
        with pytest.raises(MissingFeedError):
            landing.read_export(feed)


def test_increments_with_same_header_share_file_scan(landing, capsys):
    content_by_day = {
        date(2024, 1, day): f"city_id,amount\n{day},1\n" for day in range(1, 6)
    }
    content_by_day[date(2024, 1, 6)] = "amount,city_id\n1,6\n"
    for day, content in content_by_day.items():
        write_text(landing.increment_path(RESEARCH, day), content)
    df = landing.read_increments(RESEARCH, list(content_by_day))
    df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert_rows(df, [(day.day, 1, day) for day in content_by_day])


def test_database_append_creates_table_then_matches_columns_by_name(spark):
    database = Database.configured(spark)
    first_df = orders(
        spark,
        {"item_id": None, "first_name": ""},
        {"item_id": 1, "first_name": " x" * 40_000},
    ).drop("id")
    second_df = orders(
        spark,
        {
            "item_id": 2**40,
            "first_name": None,
            "date_time": "2024-10-06 02:15:00.000001",
        },
    ).drop("id")
    assert database.append(first_df, "orders") == 2
    assert (
        database.append(second_df.select(*reversed(second_df.columns)), "orders") == 1
    )
    assert collect_rows(database.read("orders")) == collect_rows(
        first_df.union(second_df)
    )


def test_database_read_balances_identical_rows_across_partitions(spark):
    database = Database.configured(spark)
    database.append(spark.range(2000).select(lit(1).alias("item_id")), "orders")
    partition_sizes = [
        size
        for _, size in database.read("orders")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 2 * 2000 / database.connections


def test_repeated_task_commit_does_not_duplicate_database_rows(spark, monkeypatch):
    original_write = Database._write
    duplicate_counts = [1]

    def write_with_task_retry(database, df, table, mode):
        original_write(
            database,
            (
                df.union(df.limit(duplicate_counts.pop()))
                if mode == "append" and duplicate_counts
                else df
            ),
            table,
            mode,
        )

    monkeypatch.setattr(Database, "_write", write_with_task_retry)
    database = Database.configured(spark)
    batch_df = orders(spark, {}, {})
    assert database.append(batch_df, "orders") == 2
    assert not duplicate_counts
    assert collect_rows(database.read("orders", split_by="id")) == collect_rows(
        batch_df
    )
