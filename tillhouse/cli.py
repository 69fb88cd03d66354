"""The command line: one subcommand per job, so that any scheduler can run them. Exit status 3 means a failed check."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from tillhouse.catalog import all_queries
from tillhouse.mart.calendar import build_calendar, extend_calendar
from tillhouse.plans.backfill import run_backfill
from tillhouse.plans.daily import RunReport, run_daily
from tillhouse.plans.erasure import erase_inactive
from tillhouse.plans.full_load import run_checked_load, run_initial_load
from tillhouse.plans.publishing import publish
from tillhouse.plans.shops import run_shop_files
from tillhouse.plans.upkeep import merge_orders, rebuild_history
from tillhouse.quality.audit import failed_checks
from tillhouse.quality.checks import EXPECTED_CUSTOMERS, TOLERANCE
from tillhouse.schemas import AUDIT, DAILY_FEEDS, FEEDS, LOGS
from tillhouse.session import build_session, create_local_session
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Landing
from tillhouse.sources.shop_files import read_lines
from tillhouse.sources.uploads import REJECTED_UPLOADS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.cleaning import clean_delivery
from tillhouse.staging.compaction import TARGET_FILE_BYTES, compact
from tillhouse.staging.maintenance import delete_range
from tillhouse.streaming.jobs import StreamJobs
from tillhouse.streaming.landing import LandingZone
from tillhouse.streaming.uploads import stage_uploads

Options = argparse.Namespace

EXIT_CHECK_FAILED = 3
MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    settings = (
        {"spark.checkpoint.dir": options.checkpoint_dir}
        if options.checkpoint_dir
        else {}
    )
    metastore = options.run is not _query
    if options.local:
        spark = create_local_session(options.local, settings, metastore=metastore)
    else:
        spark = build_session(settings=settings, metastore=metastore)
    return (
        options.run(Warehouse(spark, options.warehouse, options.prefix), options) or 0
    )


def _initial_load(warehouse: Warehouse, options: Options) -> None:
    """Load the four full feeds into staging."""
    print(*run_initial_load(warehouse, _create_landing(warehouse, options)), sep="\n")


def _checked_load(warehouse: Warehouse, options: Options) -> int:
    """Load a date's full feeds, run the quality checks and log their outcomes."""
    landing = _create_landing(warehouse, options)
    run = run_checked_load(
        warehouse, landing, options.day, options.expected_customers, options.tolerance
    )
    run.results.show(truncate=False)
    return EXIT_CHECK_FAILED if run.failed else 0


def _daily(warehouse: Warehouse, options: Options) -> None:
    """Stage one day's increments, extend the dimensions and rebuild the facts."""
    _print_report(
        run_daily(warehouse, _create_landing(warehouse, options), options.day)
    )


def _backfill(warehouse: Warehouse, options: Options) -> None:
    """Catch up on a range of days in one job."""
    _print_report(
        run_backfill(
            warehouse,
            _create_landing(warehouse, options),
            options.first,
            options.last,
            options.run_id,
        )
    )


def _shop_files(warehouse: Warehouse, options: Options) -> None:
    """Take new shop files from an inbox to the mart."""
    spark = warehouse.spark
    _print_row_counts(
        run_shop_files(
            warehouse,
            LandingZone(spark, options.zone),
            read_lines(spark, options.inbox),
        )
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Let a streaming job catch up with its inboxes, and show the first rows of its table."""
    jobs = StreamJobs(warehouse, options.inboxes, options.state, options.csv)
    StreamJobs.by_name()[options.job](jobs).show(MAX_DISPLAY_ROWS)


def _uploads(warehouse: Warehouse, options: Options) -> None:
    """Stage new uploaded order files, each whole or not at all, and list the refused ones."""
    stage_uploads(warehouse, options.inbox, options.state)
    warehouse.table(REJECTED_UPLOADS).read().orderBy(
        "delivery_id", ascending=False
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def _publish(warehouse: Warehouse, options: Options) -> None:
    """Append a staged table, or a landed full feed, to the configured database and reconcile it."""
    feed = next(feed for feed in FEEDS if feed.name == options.feed)
    if options.landing:
        rows = clean_delivery(
            feed, _create_landing(warehouse, options).read_export(feed)
        )
    else:
        rows = warehouse.table(feed.staging).read()
    publish(
        Database.configured(warehouse.spark), rows.select(*feed.columns), feed.name
    ).show(MAX_DISPLAY_ROWS)


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Merge the small files in each day of a staging table."""
    feed = next(feed for feed in DAILY_FEEDS if feed.name == options.feed)
    print(
        f"{compact(warehouse.table(feed.staging), options.target_bytes)} days rewritten"
    )


def _erase_inactive(warehouse: Warehouse, options: Options) -> None:
    """Erase the customers who have no order or event from a cutoff on."""
    erase_inactive(warehouse, options.cutoff).groupBy("table_name", "action").sum(
        "row_count"
    ).show()


def _merge_orders(warehouse: Warehouse, options: Options) -> None:
    """Upsert a range of order increments by business key, so that corrections win."""
    merge_orders(
        warehouse, _create_landing(warehouse, options), options.first, options.last
    )


def _rebuild_history(warehouse: Warehouse, options: Options) -> None:
    """Rebuild a range of days in the all-days sales and retention facts."""
    _print_row_counts(rebuild_history(warehouse, options.first, options.last))


def _extend_calendar(warehouse: Warehouse, options: Options) -> None:
    """Add a range of days to the calendar dimension."""
    days = build_calendar(warehouse.spark, options.first, options.last)
    print(f"{extend_calendar(warehouse, days, date.today())} days added")


def _delete_range(warehouse: Warehouse, options: Options) -> None:
    """Delete a range of days, or of exact times, from a staged log."""
    log = next(log for log in LOGS if log.name == options.log)
    delete_range(warehouse.table(log.staging), options.start, options.end)


def _failed_checks(warehouse: Warehouse, _: Options) -> None:
    """Show the latest failures in the audit log."""
    failed_checks(warehouse.table(AUDIT).read()).orderBy(
        "datetime", ascending=False
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def _query(warehouse: Warehouse, options: Options) -> None:
    """Run a query on a snapshot folder, and show its first rows or write all of them."""
    rows = all_queries()[options.name](warehouse.spark, options.snapshot)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", help="folder for new tables; by default the catalog's own"
    )
    parser.add_argument(
        "--prefix", default="", help="prefix of the staging and mart namespaces"
    )
    parser.add_argument(
        "--checkpoint-dir",
        help="shared working folder; by default spark.checkpoint.dir",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *dates: str, landing: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        if landing:
            sub.add_argument("landing", help="folder that the feeds are delivered to")
        for argument in dates:
            sub.add_argument(argument, type=date.fromisoformat, help="yyyy-MM-dd")
        return sub

    command(_initial_load, landing=True)
    checked = command(_checked_load, "day", landing=True)
    checked.add_argument("--expected-customers", type=int, default=EXPECTED_CUSTOMERS)
    checked.add_argument("--tolerance", type=Decimal, default=TOLERANCE)
    command(_daily, "day", landing=True)
    command(_backfill, "first", "last", landing=True).add_argument(
        "--run-id", help="by default the range"
    )
    shops = command(_shop_files)
    shops.add_argument("inbox", help="folder of <shop>/<yyyy-MM-dd><feed>.csv")
    shops.add_argument("zone", help="folder that keeps the landed files")
    stream = command(_stream)
    stream.add_argument("job", choices=StreamJobs.by_name())
    stream.add_argument(
        "inboxes", help="folder with one subfolder of arriving files per feed"
    )
    stream.add_argument(
        "state", help="folder for the jobs' checkpoints and summary tables"
    )
    stream.add_argument(
        "--csv", action="store_true", help="the files are CSV rather than Parquet"
    )
    uploads = command(_uploads)
    uploads.add_argument(
        "inbox", help="folder of delivery_id=<n>/file_path=<escaped name>/<file>"
    )
    uploads.add_argument("state", help="folder for the job's checkpoints")
    published = command(_publish)
    published.add_argument("feed", choices=[feed.name for feed in FEEDS])
    published.add_argument(
        "--landing",
        help="publish the full feed in this folder instead of the staged table",
    )
    compacted = command(_compact)
    compacted.add_argument("feed", choices=[feed.name for feed in DAILY_FEEDS])
    compacted.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    command(_erase_inactive).add_argument(
        "cutoff", type=datetime.fromisoformat, help="yyyy-MM-dd[THH:mm:ss]"
    )
    command(_merge_orders, "first", "last", landing=True)
    command(_rebuild_history, "first", "last")
    command(_extend_calendar, "first", "last")
    delete = command(_delete_range)
    delete.add_argument("log", choices=[log.name for log in LOGS])
    for bound in ("start", "end"):
        delete.add_argument(
            bound,
            type=_date_or_time,
            help="yyyy-MM-dd or yyyy-MM-ddTHH:mm:ss, included",
        )
    command(_failed_checks)

    queries = all_queries()
    query = command(_query)
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("snapshot", help="folder of Parquet tables")
    query.add_argument("--output", help="new folder for the result, as Parquet")
    summaries = (
        f"  {name}: {inspect.getdoc(function).splitlines()[0]}"
        for name, function in queries.items()
    )
    query.epilog = "\n".join(["queries:", *summaries])
    return parser


def _date_or_time(text: str) -> date | datetime:
    return (
        date.fromisoformat(text)
        if len(text) <= len("yyyy-MM-dd")
        else datetime.fromisoformat(text)
    )


def _create_landing(warehouse: Warehouse, options: Options) -> Landing:
    return Landing(warehouse.spark, options.landing)


def _print_report(report: RunReport) -> None:
    print(*report.loads, sep="\n")
    _print_row_counts(report.mart_rows)


def _print_row_counts(rows: dict[str, int]) -> None:
    for table, count in rows.items():
        print(f"{table}: {count} rows written")
