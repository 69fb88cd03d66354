"""Shop file pipeline: land, parse, quarantine, validate, stage, extend the dimensions and rebuild the fact tables.

Each run parses only the files landed since the last completed run. Records are appended to staging instead of
overwriting the day, because one shop's delivery must not replace another shop's rows.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit

from tillhouse.functions.dates import run_timestamp
from tillhouse.mart.calendar import build_calendar, extend_calendar
from tillhouse.operators.joins import find_missing_rows, union_by_name
from tillhouse.operators.ranking import keep_first
from tillhouse.plans.daily import refresh_mart
from tillhouse.quality import checks
from tillhouse.quality.audit import log_checks_once
from tillhouse.schemas import CALENDAR, DAILY_FEEDS, FEEDS, LOGS, STAGING, TableSpec
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently_by_name, create_single_row_df
from tillhouse.sources.shop_files import (
    QUARANTINE,
    ParsedFiles,
    extract_date_from_file_name,
    parse_files,
)
from tillhouse.sources.warehouse import Warehouse, collect_distinct_days
from tillhouse.staging.cleaning import with_load_dates
from tillhouse.streaming.landing import LandingZone

LINE_KEYS = ("file_path", "line_no")
SHOP_FILE_RUNS = TableSpec(
    STAGING, "shop_file_runs", {"batch_id": "bigint", "business_date": "date"}
)


def run_shop_files(
    warehouse: Warehouse, zone: LandingZone, incoming_df: DataFrame
) -> dict[str, int]:
    """Land incoming files with new names, load them into the mart and return the number of rows written per table.

    Fact tables are rebuilt for the latest business date in any landed file name. Failed checks are logged to the
    audit table but do not stop the run, since invalid lines have already been quarantined.
    """
    spark = warehouse.spark
    batch_id = zone.land_inbox(incoming_df)
    runs_table = warehouse.table(SHOP_FILE_RUNS)
    last_batch_id, day = (
        runs_table.read().agg(F.max("batch_id"), F.max("business_date")).first()
    )
    lines = zone.lines(after=last_batch_id)

    parsed = run_concurrently_by_name(
        spark, {feed: partial(parse_files, lines, feed) for feed in FEEDS}
    )
    rejected_df = union_by_name(files.rejected() for files in parsed.values())
    write_tasks = {
        feed.name: partial(_stage_new_records, warehouse, files)
        for feed, files in parsed.items()
    }
    write_tasks[QUARANTINE.name] = partial(
        warehouse.table(QUARANTINE).append_missing, rejected_df, LINE_KEYS
    )
    rows_written = run_concurrently_by_name(spark, write_tasks)

    if days := sorted(
        collect_distinct_days(
            lines.select(extract_date_from_file_name().alias("day")), "day"
        )
        - {None}
    ):
        day = max(days[-1], day or date.min)
        check_dfs = [
            checks.run_checks(
                parsed[log].accepted(), log.name, [checks.not_null_check(log.name)]
            )
            for log in LOGS
        ]
        check_dfs.append(
            checks.check_feeds_present(
                zone.lines().filter(extract_date_from_file_name().isin(days)),
                DAILY_FEEDS,
                days,
            )
        )
        checked_at = coalesce("business_date", run_timestamp(day))
        log_checks_once(
            warehouse,
            union_by_name(check_dfs),
            checked_at,
            f"shop files after batch {last_batch_id}",
        )
        rows_written[CALENDAR.name] = extend_calendar(
            warehouse, build_calendar(spark, days[0], day), day
        )
        rows_written |= refresh_mart(warehouse, day)
    runs_table.insert_select(
        create_single_row_df(spark).select(lit(batch_id), lit(day)),
        ["batch_id", "business_date"],
    )
    return rows_written


def _stage_new_records(warehouse: Warehouse, files: ParsedFiles) -> int:
    """Append records not yet in staging, matching on business key, or on file path and line number if there is none."""
    table = warehouse.table(files.feed.staging)
    df = materialize(
        with_load_dates(files.feed, files.unique(), extract_date_from_file_name())
    )
    new_dfs = []
    if files.feed.is_log:
        deduplicated_df = keep_first(
            df.filter(isnotnull("uniq_id")), ["uniq_id"], ["loaded_on", *LINE_KEYS]
        )
        new_dfs.append(find_missing_rows(deduplicated_df, table.read(), ["uniq_id"]))
        df = df.filter(isnull("uniq_id"))
    new_dfs.append(
        find_missing_rows(df, table.read().filter(isnotnull("file_path")), LINE_KEYS)
    )
    return table.append(union_by_name(new_dfs))
