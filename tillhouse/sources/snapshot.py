"""Read a snapshot: a warehouse's feeds and tables stored as Parquet files in a single directory.

Every ``queries`` module runs on a snapshot. Reports read it directly. Jobs are replayed from it, unchanged, in a
temporary warehouse, which allows a dry run of a load before it touches production tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillhouse.functions.dates import is_on_day
from tillhouse.operators.constraints import to_dataframe_type
from tillhouse.operators.joins import maybe_sharing_keys
from tillhouse.operators.ranking import keep_first, keep_first_where
from tillhouse.schemas import (
    ACTIVITY,
    AUDIT,
    DIMENSIONS,
    LINE_COLUMNS,
    LOGS,
    ORDERS,
    PRICES,
    RESEARCH,
    Feed,
    TableSpec,
    to_ddl,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.cleaning import clean_delivery

# Default dates for snapshot queries.
FIRST_DAY = date(2024, 10, 7)
LAST_FULL_DAY = date(2025, 1, 26)
FIRST_INCREMENT_DAY = date(2025, 1, 27)
LAST_FULL_INCREMENT_DAY = date(2025, 2, 2)

SHOP_LINES = "landing_lines"
UPLOAD_LINES = "upload_lines"
TABLES = {
    **{log.name: log.delivered_columns for log in LOGS},
    **{log.increment_name: log.increment_columns for log in LOGS},
    RESEARCH.name: RESEARCH.increment_columns,
    PRICES.name: PRICES.columns,
    SHOP_LINES: LINE_COLUMNS,
    UPLOAD_LINES: LINE_COLUMNS,
    **{
        spec.name: {
            name: to_dataframe_type(dtype)
            for name, dtype in spec.columns.items()
            if name != "added_on"
        }
        for spec in (*DIMENSIONS, AUDIT)
    },
}


@dataclass(frozen=True)
class Snapshot:
    """A directory containing a ``<name>.parquet`` dataset for each entry in ``TABLES``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def export(self, feed: Feed) -> DataFrame:
        """Return the feed's raw full export."""
        df = self.table(feed.name)
        return (
            df.filter(isnull("business_date")).drop("business_date")
            if feed is RESEARCH
            else df
        )

    def increments(self, feed: Feed) -> DataFrame:
        """Return the feed's raw daily increments, with each row tagged with its file's ``business_date``."""
        if feed is RESEARCH:
            return self.table(feed.name).dropna(subset=["business_date"])
        return self.table(feed.increment_name)

    def increment(self, feed: Feed, day: date) -> DataFrame:
        return (
            self.increments(feed)
            .filter(col("business_date") == day)
            .drop("business_date")
        )

    def log(self, feed: Feed) -> DataFrame:
        """Deduplicate a log's export to the first row per business key, retaining ``id`` to break timestamp ties."""
        return keep_first(self.export(feed), ["uniq_id"], ["id"])

    def orders(self) -> DataFrame:
        return self.log(ORDERS)

    def orders_on(self, day: date) -> DataFrame:
        """Return the deduplicated ``orders`` dated ``day``."""
        return keep_first_where(
            self.export(ORDERS), ["uniq_id"], ["id"], is_on_day(day)
        )

    def orders_of_pairs(self, day: date) -> DataFrame:
        """Return all ``orders`` for the customer-item pairs that have an order on ``day``.

        The filter is approximate, so a few other orders may be included. Filtered-out rows are never shuffled.
        """
        raw_df = self.export(ORDERS)
        candidates_df = maybe_sharing_keys(
            raw_df, raw_df.filter(is_on_day(day)), ["customer_id", "item_id"]
        )
        return keep_first(
            maybe_sharing_keys(raw_df, candidates_df, ["uniq_id"]), ["uniq_id"], ["id"]
        )

    def activity(self) -> DataFrame:
        return self.log(ACTIVITY)

    def shop_lines(self) -> DataFrame:
        """Return the raw shop files, one row per line."""
        return self.table(SHOP_LINES)

    def restore(
        self, feeds: Sequence[Feed] = (), tables: Sequence[TableSpec] = ()
    ) -> Warehouse:
        """Create a temporary warehouse, stage the full exports of ``feeds`` and copy in ``tables`` unchanged."""
        warehouse = Warehouse.temporary(self.spark)
        table_dfs = {
            feed.staging: clean_delivery(feed, self.export(feed)) for feed in feeds
        }
        table_dfs |= {spec: self.table(spec.name) for spec in tables}
        run_concurrently(
            self.spark,
            (
                partial(warehouse.table(spec).append, df)
                for spec, df in table_dfs.items()
            ),
        )
        return warehouse
