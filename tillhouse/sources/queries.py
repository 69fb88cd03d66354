"""Feed ingestion and export queries that run against a snapshot directory."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import ACTIVITY, ORDERS, PRICES, RESEARCH, Feed
from tillhouse.scratch import create_scratch_dir
from tillhouse.sources import shop_files, uploads
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import read_feed, write_feed
from tillhouse.sources.snapshot import UPLOAD_LINES, Snapshot
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.cleaning import clean_delivery, with_load_dates

logger = logging.getLogger(__name__)

# Site activity where only the timestamp and customer id are cast, so no other value can cause a line to be rejected.
EXTENDED_ACTIVITY = replace(
    ACTIVITY, columns={**ACTIVITY.columns, "item_id": "string", "promo_code": "string"}
)


def read_order_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stage shop order files in any column layout, quarantine invalid lines and return the staged rows."""
    parsed = shop_files.parse_files(Snapshot(spark, snapshot_dir).shop_lines(), ORDERS)
    warehouse = Warehouse.temporary(spark)
    staging_table = warehouse.table(ORDERS.staging)
    rejected_count = warehouse.table(shop_files.QUARANTINE).append(parsed.rejected())
    staged_count = staging_table.append(
        with_load_dates(
            ORDERS, parsed.unique(), shop_files.extract_date_from_file_name()
        )
    )
    logger.info(
        "Staged %d order lines and quarantined %d", staged_count, rejected_count
    )
    return staging_table.read("file_path", "line_no", *ORDERS.columns)


def rejected_order_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the shop order lines that cannot be staged, each with its first rejection reason."""
    return shop_files.parse_files(
        Snapshot(spark, snapshot_dir).shop_lines(), ORDERS
    ).rejected()


def read_day_files(
    spark: SparkSession,
    snapshot_dir: str,
    feed: Feed = EXTENDED_ACTIVITY,
    day: date = date(2025, 1, 31),
) -> DataFrame:
    """Return the valid shop file records for one feed and day, and log the number of rejected lines."""
    parsed = shop_files.parse_files(
        Snapshot(spark, snapshot_dir).shop_lines(), feed, day
    )
    logger.info(
        "Rejected %d lines of %s on %s", parsed.rejected().count(), feed.name, day
    )
    return parsed.accepted().drop("extras")


def infer_feed_types(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Infer the column types of the shops' research and price files."""
    return shop_files.infer_types(
        Snapshot(spark, snapshot_dir).shop_lines(), [RESEARCH, PRICES]
    )


def feed_header_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns for each delivered order file."""
    return shop_files.detect_header_drift(
        Snapshot(spark, snapshot_dir).shop_lines(), ORDERS
    )


def load_uploaded_orders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load or reject each uploaded order file in full. Return the staged orders and one row per rejected file."""
    warehouse = Warehouse.temporary(spark)
    uploads.store_uploads(
        warehouse,
        uploads.validate_upload_lines(
            Snapshot(spark, snapshot_dir).table(UPLOAD_LINES)
        ),
    )
    outcome_specs = {
        "loaded": uploads.UPLOADED_ORDERS,
        "refused": uploads.REJECTED_UPLOADS,
    }
    result_df = union_by_name(
        warehouse.table(spec).read("*", lit(outcome).alias("outcome"))
        for outcome, spec in outcome_specs.items()
    )
    return result_df.select(*uploads.FILE_COLUMNS, "outcome", *ORDERS.columns)


def export_order_feed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export the order feed as CSV and read it back. All values round-trip except empty strings, which become null."""
    orders = Snapshot(spark, snapshot_dir).export(ORDERS)
    path = f"{create_scratch_dir(spark, 'export')}/{ORDERS.name}.csv"
    write_feed(orders, path)
    return read_feed(spark, path, dict(orders.dtypes), null_tokens=[""])


def publish_to_database(
    spark: SparkSession,
    snapshot_dir: str,
    day: date = date(2025, 1, 28),
    database: Database | None = None,
) -> DataFrame:
    """Append one day's cleaned orders to a relational database table and return the table's rows."""
    database = database or Database.configured(spark)
    batch = clean_delivery(
        ORDERS, Snapshot(spark, snapshot_dir).increment(ORDERS, day)
    ).select(*ORDERS.columns)
    logger.info("Published %d orders of %s", database.append(batch, ORDERS.name), day)
    return database.read(ORDERS.name)
