"""Check that streaming jobs produce the same tables regardless of micro-batch boundaries and failures."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import events, lines, make_int_df, orders, write_text
from tests.comparing import assert_matches_sql, assert_rows
from tillhouse.catalog import get_reference_sql
from tillhouse.schemas import ORDERS
from tillhouse.sources.snapshot import Snapshot
from tillhouse.staging.cleaning import clean_delivery
from tillhouse.streaming import batches, landing, loading, queries, views
from tillhouse.streaming.jobs import StreamJobs
from tillhouse.streaming.tables import BatchLog, KeyedTable

STREAMS = [
    queries.land_new_files,
    queries.stream_stage_orders,
    queries.stream_dim_customer,
    queries.stream_late_orders,
    queries.stream_daily_sales,
    queries.stream_item_retention,
    queries.stream_quality_monitor,
    queries.stream_sessions,
    queries.stream_abandoned_carts,
]


def write_inbox_stream(df, inbox_dir):
    """Append a DataFrame to the inbox directory as Parquet and return a stream that reads the directory."""
    df.write.mode("append").parquet(str(inbox_dir))
    return batches.read_parquet_stream(df.sparkSession, str(inbox_dir), dict(df.dtypes))


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, awkward_snapshot, monkeypatch, query
):
    failed_batch_ids = []
    original_process_available = batches.process_available

    def process_with_one_failure(stream, checkpoint, handle):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                failed_batch_ids.append(batch_id)
                raise InterruptedError

        try:
            original_process_available(stream, checkpoint, handle_then_fail)
        except StreamingQueryException:
            original_process_available(stream, checkpoint, handle)

    for module in (batches, landing, loading, views):
        monkeypatch.setattr(module, "process_available", process_with_one_failure)
    assert_matches_sql(
        query(spark, awkward_snapshot, waves=3),
        get_reference_sql(query),
        awkward_snapshot,
    )
    assert failed_batch_ids == [1] * (
        2 if query is queries.stream_item_retention else 1
    )


def test_deduplication_sorts_only_previously_seen_or_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    sorted_row_counts = []
    deduped_rows = []
    original_keep_first = batches.keep_first

    def keep_first_spy(df, *args):
        sorted_row_counts.append(df.count())
        return original_keep_first(df, *args)

    monkeypatch.setattr(batches, "keep_first", keep_first_spy)
    unique_rows = [(key, key) for key in range(200)]
    for batch_rows in (
        [*unique_rows, (201, None), (200, None)],
        [(300, 7), (302, 500), (301, 500), (303, 501), (304, None)],
    ):
        stream = write_inbox_stream(
            make_int_df(spark, "id uniq_id", batch_rows), tmp_path / "inbox"
        )
        batches.process_deduplicated(
            stream,
            str(tmp_path / "state"),
            lambda df, _: deduped_rows.extend(df.collect()),
        )
    assert sorted((row.id, row.uniq_id) for row in deduped_rows) == [
        *unique_rows,
        (200, None),
        (301, 500),
        (303, 501),
    ]
    assert sorted_row_counts == [2, 4]


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"key": "bigint"}, {"value": "bigint"}, compact_every=2
    )
    assert_rows(table.read(), [])
    table.add(
        make_int_df(spark, "key value", [(1, 1), (1, 1), (2, None), (None, 5)]), 0
    )
    table.upsert(
        make_int_df(spark, "key value", [(3, 3)]),
        1,
        deleted=make_int_df(spark, "key", [(1,)]),
    )
    for _ in range(2):
        table.add(make_int_df(spark, "key value", [(1, 7), (None, 1)]), 2)

    assert (tmp_path / "compacted" / "batch_id=1").is_dir()
    assert_rows(table.read(before=1), [(1, 2), (2, None), (None, 5)])
    assert_rows(table.read(before=2), [(2, None), (3, 3), (None, 5)])
    assert_rows(table.read(), [(1, 7), (2, None), (3, 3), (None, 6)])


def test_multilevel_compaction_preserves_deletes_and_reduces_directories_read(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), {"key": "bigint"}, {}, compact_every=2)
    for batch_id in range(7):
        table.upsert(
            make_int_df(spark, "key", [(batch_id,)]),
            batch_id,
            deleted=make_int_df(spark, "key", [(batch_id - 4,)]),
        )
    assert_rows(table.read(), zip([3, 4, 5, 6]))
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {
        "compacted/batch_id=3",
        "compacted/batch_id=5",
        "changes/batch_id=6",
    }


@pytest.mark.parametrize("name", ["item_retention", "sessions", "abandoned_carts"])
def test_backlog_processed_in_multiple_batches_matches_reference_sql(
    warehouse, awkward_snapshot, tmp_path, name
):
    for table_name in ("user_order_log", "user_activity_log"):
        source_df = Snapshot(warehouse.spark, awkward_snapshot).table(table_name)
        for predicate in ("id < 700", "id BETWEEN 700 AND 1400", "id > 1400"):
            source_df.filter(predicate).coalesce(1).write.mode("append").parquet(
                str(tmp_path / table_name)
            )
    jobs = StreamJobs(warehouse, str(tmp_path), str(tmp_path / "state"), batch_bytes=1)
    assert_matches_sql(
        getattr(jobs, name)(),
        get_reference_sql(getattr(queries, f"stream_{name}")),
        awkward_snapshot,
    )
    assert len(list(tmp_path.glob("state/*/checkpoint/commits/[0-9]"))) == 3


def test_sessions_span_midnight_without_batch_reading_other_partitions(spark, tmp_path):
    timestamps = [datetime(2024, 1, 3, 23, 50), datetime(2024, 1, 4, 0, 10)]
    activity_df = events(spark, *({"date_time": timestamp} for timestamp in timestamps))
    sessions = views.Sessions(spark, str(tmp_path / "view"))
    sessions.catch_up(
        write_inbox_stream(activity_df.filter("id = 2"), tmp_path / "inbox")
    )
    [partition_file] = tmp_path.glob("view/sessions/changes/*/day=2024-01-04/*.parquet")
    original_bytes = partition_file.read_bytes()

    partition_file.write_bytes(b"deliberately unreadable")
    sessions.catch_up(write_inbox_stream(activity_df, tmp_path / "inbox"))
    partition_file.write_bytes(original_bytes)
    assert_rows(sessions.read(), [(1, *timestamps, 2, 0)])


def test_csv_stream_maps_columns_by_name_and_preserves_staged_rows(
    spark, warehouse, tmp_path
):
    warehouse.table(ORDERS.staging).append(
        clean_delivery(ORDERS, orders(spark, {"uniq_id": "old", "status": "kept"}))
    )
    write_text(
        tmp_path / ORDERS.increment_name / "a.csv",
        "quantity,uniq_id,promo\n1,a,x\n2,a\n3,old\nNA,b\n",
    )
    write_text(
        tmp_path / ORDERS.increment_name / "b.csv",
        "id,uniq_id,status\n2,c,later\n1,c,\n",
    )
    staged_df = StreamJobs(
        warehouse, str(tmp_path), str(tmp_path / "state"), csv=True
    ).stage_orders()
    expected = [
        ("old", 1, "kept"),
        ("a", 1, "shipped"),
        ("b", None, "shipped"),
        ("c", None, None),
    ]
    assert_rows(staged_df.select("uniq_id", "quantity", "status"), expected)


def test_late_event_merges_two_sessions(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, 3, 10),
        datetime(2024, 1, 3, 11),
        datetime(2024, 1, 3, 10, 30),
    ]
    activity_df = events(spark, *({"date_time": timestamp} for timestamp in timestamps))
    sessions = views.Sessions(spark, str(tmp_path / "view"))

    sessions.catch_up(
        write_inbox_stream(activity_df.filter("id < 3"), tmp_path / "inbox")
    )
    assert sessions.read().count() == 2
    sessions.catch_up(write_inbox_stream(activity_df, tmp_path / "inbox"))
    assert_rows(sessions.read(), [(1, timestamps[0], timestamps[1], 3, 0)])


def test_order_matches_carts_that_arrive_before_or_after_it(spark, tmp_path):
    timestamps = [
        "2024-01-03 10:59:59",
        "2024-01-03 11:00",
        "2024-01-03 12:00",
        "2024-01-03 12:00:01",
    ]
    carts_df = events(
        spark,
        *({"action_name": "cart", "date_time": timestamp} for timestamp in timestamps),
    )
    order_df = orders(spark, {"date_time": "2024-01-03 12:00"})
    view = views.AbandonedCarts(spark, str(tmp_path / "view"))
    for new_carts_df, new_orders_df, abandoned_keys in [
        (carts_df.filter("id < 3"), order_df.limit(0), ["k1", "k2"]),
        (carts_df.limit(0), order_df, ["k1"]),
        (carts_df, order_df.limit(0), ["k1", "k4"]),
    ]:
        view.catch_up(
            write_inbox_stream(new_carts_df, tmp_path / "activity"),
            write_inbox_stream(new_orders_df, tmp_path / "orders"),
        )
        assert_rows(view.read().select("uniq_id"), zip(abandoned_keys))


def test_file_split_across_batches_is_fully_ingested(spark, tmp_path):
    lines_df = lines(
        spark, ("north/a.csv", "one\ntwo\n\nfour"), ("north/a.csv", "again")
    )
    landing_zone = landing.LandingZone(spark, str(tmp_path / "zone"))
    in_first_batch = "delivery_id = 1 AND line_no < 3"
    for predicate in (in_first_batch, f"NOT ({in_first_batch})"):
        landing_zone.catch_up(
            write_inbox_stream(lines_df.filter(predicate), tmp_path / "inbox")
        )
    assert_rows(landing_zone.files(), [("north/a.csv", 1, 3, 10)])


def test_overwritten_csv_file_is_not_reingested(spark, tmp_path):
    archive = BatchLog(spark, str(tmp_path / "archive"), {"value": "bigint"})
    for day, value in (
        (date(2024, 1, 1), 1),
        (date(2024, 1, 1), 2),
        (date(2024, 1, 2), 3),
    ):
        write_text(tmp_path / "inbox" / f"{day}.csv", f"value\n{value}\n")
        landing.ingest_new_files(
            str(tmp_path / "inbox"), archive, str(tmp_path / "checkpoint")
        )
    assert_rows(archive.read().drop("batch_id"), [(1,), (3,)])
