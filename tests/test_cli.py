"""Test the CLI using the shared Spark session and synthetic feeds."""

from datetime import date

import pytest

from tests.builders import write_text
from tests.comparing import assert_rows
from tillhouse import cli
from tillhouse.catalog import all_queries
from tillhouse.mart.retention import RETENTION_HISTORY
from tillhouse.mart.sales import SALES_HISTORY
from tillhouse.schemas import DAILY_FEEDS, ORDERS, SALES


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    return lambda *args: cli.main(
        ["--warehouse", warehouse.root, "--prefix", warehouse.prefix, *args]
    )


def test_daily_load_and_delete_range(run, warehouse, landing, capsys):
    content = "id,date_time,item_id\n1,2024-01-03 10:00:00,7\n"
    for feed in DAILY_FEEDS:
        write_text(f"{landing.folder}/2024-01-03/{feed.name}_inc.csv", content)
    assert run("extend-calendar", "2024-01-01", "2024-01-31") == 0
    assert run("daily", landing.folder, "2024-01-03") == 0
    assert "user_order_log 2024-01-03 loaded" in capsys.readouterr().out
    assert_rows(warehouse.table(SALES).read("date_id", "item_id"), [(20240103, 7)])

    assert run("delete-range", ORDERS.name, "2024-01-03", "2024-01-03T10:00:00") == 0
    assert warehouse.table(ORDERS.staging).read().isEmpty()


def test_merged_correction_propagates_to_history_tables(run, warehouse, landing):
    header = "id,uniq_id,date_time,customer_id,item_id,payment_amount\n"
    records_by_day = {
        "2024-01-03": "1,a,2024-01-01,1,7,5\n2,b,2024-01-03,1,7,5",
        "2024-01-04": "1,b,2024-01-04,1,7,6",
    }
    for day, records in records_by_day.items():
        write_text(f"{landing.folder}/{day}/user_order_log_inc.csv", header + records)
        assert run("merge-orders", landing.folder, day, day) == 0
        assert run("rebuild-history", "2024-01-02", "2024-01-04") == 0
    assert_rows(
        warehouse.table(SALES_HISTORY).read("sale_date", "payment_amount"),
        [(date(2024, 1, 4), 6)],
    )
    retention_df = warehouse.table(RETENTION_HISTORY).read(
        "business_date", "returning_customers_revenue"
    )
    assert_rows(retention_df, [(date(2024, 1, 4), 12)])


def test_failed_checks_set_exit_code_and_are_listed(run, landing, capsys):
    assert run("checked-load", landing.folder, "2024-01-03") == cli.EXIT_CHECK_FAILED
    capsys.readouterr()
    assert run("failed-checks") == 0
    assert capsys.readouterr().out.count("file_sensor") == len(DAILY_FEEDS)


def test_stream_ingests_new_csv_files_into_staging(run, warehouse, tmp_path):
    header = ",".join(["id", *ORDERS.columns, "business_date"])
    for day, key in (("2024-01-03", "a"), ("2024-01-04", "b")):
        records = [
            ",".join([str(row_id), uniq_id, *[""] * 11, day])
            for row_id, uniq_id in enumerate(["a", key])
        ]
        write_text(
            tmp_path / "inboxes" / "user_order_log_inc" / f"{day}.csv",
            "\n".join([header, *records]),
        )
        assert (
            run(
                "stream",
                "stage-orders",
                str(tmp_path / "inboxes"),
                str(tmp_path / "state"),
                "--csv",
            )
            == 0
        )
    assert_rows(warehouse.table(ORDERS.staging).read("uniq_id"), [("a",), ("b",)])


def test_query_writes_result_as_parquet(run, spark, awkward_snapshot, tmp_path):
    assert (
        run(
            "query",
            "order_log_profile",
            awkward_snapshot,
            "--output",
            str(tmp_path / "profile"),
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "profile")).select("column_name"),
        zip(["id", *ORDERS.columns]),
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in all_queries())
