"""Warehouse table writes, constraints and scratch directories."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, input_file_name, lit

from tests.builders import make_df, make_int_df
from tests.comparing import assert_rows
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.schemas import AUDIT, MART, RETENTION, TableSpec
from tillhouse.scratch import (
    CHECKPOINT_DIR_SETTING,
    create_scratch_dir,
    get_checkpoint_dir,
)
from tillhouse.session import create_single_row_df, session_defaults
from tillhouse.sources.warehouse import Warehouse

UNPARTITIONED_SPEC = TableSpec(MART, "plain", {"key": "bigint", "value": "bigint"})
PARTITIONED_SPEC = TableSpec(
    MART, "daily", {"key": "bigint", "day": "date"}, partition="day"
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


@pytest.fixture
def daily(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(
        make_df(spark, PARTITIONED_SPEC.columns, [(1, MONDAY), (2, TUESDAY), (3, None)])
    )
    return table


def test_append_matches_columns_by_name_and_insert_by_position(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert table.append(make_int_df(spark, "value key", [(10, 1), (20, 2)])) == 2
    assert table.insert_select(make_int_df(spark, "anything", [(30,)]), ["value"]) == 1
    assert_rows(table.read(), [(1, 10), (2, 20), (None, 30)])


def test_append_rejects_column_not_in_schema(spark, warehouse):
    with pytest.raises(ConstraintViolation, match="no column other"):
        warehouse.table(UNPARTITIONED_SPEC).append(make_int_df(spark, "key other", []))


def test_append_unique_skips_batch_if_any_key_exists(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert table.append_unique(make_int_df(spark, "key", zip([1, None])), "key") == 2
    assert table.append_unique(make_int_df(spark, "key", zip([2, 1])), "key") is None
    assert table.append_unique(make_int_df(spark, "key", zip([3, None])), "key") == 2
    assert_rows(table.read("key"), zip([1, 3, None, None]))


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=["plain", "partitioned"]
)
def test_empty_overwrite_truncate_and_reset_each_clear_table(spark, warehouse, spec):
    table = warehouse.table(spec)
    for clear_table in (
        lambda: table.overwrite(make_int_df(spark, "key", [])),
        table.truncate,
        table.reset,
    ):
        table.append(make_int_df(spark, "key", [(1,)]))
        clear_table()
        assert_rows(table.read(), [])


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=["plain", "partitioned"]
)
def test_failed_overwrite_preserves_existing_rows(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.append(make_int_df(spark, "key", zip([1, 2])))
    with pytest.raises(Exception, match="killed"):
        table.overwrite(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('killed')) AS key")
        )
    assert_rows(table.read("key"), zip([1, 2]))
    assert table.overwrite(table.read().filter("key = 2")) == 1
    assert_rows(table.read("key"), [(2,)])


def test_overwrite_stays_under_warehouse_root_when_path_needs_escaping(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "our tables"), "escaped_").table(
        UNPARTITIONED_SPEC
    )
    table.overwrite(make_int_df(spark, "key", [(1,)]))
    assert_rows(table.read("key"), [(1,)])
    assert [path.name for path in tmp_path.iterdir()] == ["our tables"]


def test_replace_days_drops_target_partitions_without_new_rows(spark, daily):
    assert (
        daily.replace_days(
            make_df(spark, PARTITIONED_SPEC.columns, [(4, MONDAY)]),
            [MONDAY, None, FRIDAY],
        )
        == 1
    )
    assert_rows(daily.read(), [(4, MONDAY), (2, TUESDAY)])
    assert daily.days() == {MONDAY, TUESDAY}


def test_pre_gregorian_dates_are_valid_partition_values(spark, daily):
    pre_gregorian_dates = [date(1, 1, 1), date(1582, 10, 10)]
    daily.replace_days(
        make_df(spark, PARTITIONED_SPEC.columns, enumerate(pre_gregorian_dates)),
        pre_gregorian_dates,
    )
    assert_rows(daily.read_days(pre_gregorian_dates), enumerate(pre_gregorian_dates))


def test_upsert_moves_rows_between_partitions_without_rewriting_other_files(
    spark, daily
):
    unaffected_files = [
        row
        for row in daily.read().select(input_file_name()).collect()
        if str(TUESDAY) in row[0]
    ]
    daily.upsert(
        make_df(
            spark, PARTITIONED_SPEC.columns, [(1, FRIDAY), (3, FRIDAY), (None, None)]
        ),
        "key",
    )
    assert_rows(daily.read(), [(1, FRIDAY), (2, TUESDAY), (3, FRIDAY), (None, None)])
    assert (
        daily.read_days([TUESDAY]).select(input_file_name()).collect()
        == unaffected_files
    )


def test_reopened_warehouse_reads_existing_rows(spark, warehouse, daily):
    assert (
        Warehouse(spark, warehouse.root, warehouse.prefix)
        .table(PARTITIONED_SPEC)
        .read()
        .count()
        == 3
    )


def test_opening_existing_table_with_different_schema_raises(spark, warehouse, daily):
    with pytest.raises(ConstraintViolation, match="other columns"):
        Warehouse(spark, warehouse.root, warehouse.prefix).table(
            replace(UNPARTITIONED_SPEC, name=PARTITIONED_SPEC.name)
        )


def test_decimals_are_rounded_to_column_scale(spark, warehouse):
    table = warehouse.table(RETENTION)
    table.append(
        create_single_row_df(spark).select(
            lit(Decimal("1.005")).alias("customers_refunded")
        )
    )
    assert_rows(table.read("customers_refunded"), [(Decimal("1.01"),)])


@pytest.mark.parametrize(
    ("spec", "column", "good", "bad", "complaint"),
    [
        (
            RETENTION,
            "customers_refunded",
            Decimal(10**12 - 1),
            Decimal(10**12),
            "does not fit",
        ),
        (
            RETENTION,
            "period_name",
            "ten chars!",
            "eleven char",
            "exceeds the length limit",
        ),
        (AUDIT, "dq_check_result", Decimal("0.5"), Decimal("1.01"), "outside 0 to 1"),
    ],
)
def test_constraint_violation_fails_entire_write(
    spark, warehouse, spec, column, good, bad, complaint
):
    table = warehouse.table(spec)
    with session_defaults(spark, {"spark.sql.ansi.enabled": "false"}):
        table.append(create_single_row_df(spark).select(lit(good).alias(column)))
        with pytest.raises(Exception, match=complaint):
            table.append(
                create_single_row_df(spark).select(
                    explode(lit([good, bad])).alias(column)
                )
            )
    assert_rows(table.read(column), [(good,)])


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert spark.conf.get(CHECKPOINT_DIR_SETTING) in first_dir


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session)
