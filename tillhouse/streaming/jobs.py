"""Registry of streaming jobs and their input sources."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.schemas import ACTIVITY, CALENDAR, ORDERS, Columns, Feed
from tillhouse.sources import storage
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loading, views
from tillhouse.streaming.batches import MAX_BATCH_BYTES, read_parquet_stream
from tillhouse.streaming.landing import ingest_new_files
from tillhouse.streaming.tables import BatchLog


@dataclass(frozen=True)
class StreamJobs:
    """Jobs that read new files from ``<inboxes>/<feed>/`` and keep their state in ``folder``, one subfolder per job.

    Each job processes all available data, stops and returns the table it maintains. If ``csv`` is set, new files are
    first parsed into a Parquet archive shared by all jobs.
    """

    warehouse: Warehouse
    inboxes: str
    folder: str
    csv: bool = False
    batch_bytes: int | None = MAX_BATCH_BYTES

    @classmethod
    def by_name(cls) -> dict[str, Callable[["StreamJobs"], DataFrame]]:
        jobs = (
            cls.stage_orders,
            cls.late_orders,
            cls.add_customers,
            cls.daily_sales,
            cls.item_retention,
            cls.quality_monitor,
            cls.sessions,
            cls.abandoned_carts,
        )
        return {job.__name__.replace("_", "-"): job for job in jobs}

    def stage_orders(self) -> DataFrame:
        loading.stage_orders(
            self._increments(ORDERS), self.warehouse, f"{self.folder}/stage-orders"
        )
        return self.warehouse.table(ORDERS.staging).read()

    def late_orders(self) -> DataFrame:
        loading.route_late_orders(
            self._increments(ORDERS), self.warehouse, f"{self.folder}/late-orders"
        )
        return self.warehouse.table(loading.LATE_ORDERS).read()

    def add_customers(self) -> DataFrame:
        loading.add_customers(
            self._arrivals(ORDERS),
            self.warehouse,
            f"{self.folder}/add-customers",
            date.today(),
        )
        return loading.read_added_customers(self.warehouse)

    def daily_sales(self) -> DataFrame:
        view = views.DailySales(self.warehouse.spark, f"{self.folder}/daily-sales")
        view.catch_up(self._arrivals(ORDERS))
        return view.read(self.warehouse.table(CALENDAR).read())

    def item_retention(self) -> DataFrame:
        view = views.ItemRetention(
            self.warehouse.spark, f"{self.folder}/item-retention"
        )
        view.catch_up(self._arrivals(ORDERS))
        return view.read()

    def quality_monitor(self) -> DataFrame:
        view = views.QualityMonitor(
            self.warehouse.spark, f"{self.folder}/quality-monitor"
        )
        view.catch_up(self._arrivals(ACTIVITY))
        return view.read()

    def sessions(self) -> DataFrame:
        view = views.Sessions(self.warehouse.spark, f"{self.folder}/sessions")
        view.catch_up(self._arrivals(ACTIVITY))
        return view.read()

    def abandoned_carts(self) -> DataFrame:
        view = views.AbandonedCarts(
            self.warehouse.spark, f"{self.folder}/abandoned-carts"
        )
        view.catch_up(self._arrivals(ACTIVITY), self._arrivals(ORDERS))
        return view.read()

    def _arrivals(self, feed: Feed) -> DataFrame:
        return self._inbox(feed, feed.name, feed.delivered_columns)

    def _increments(self, feed: Feed) -> DataFrame:
        return self._inbox(feed, feed.increment_name, feed.increment_columns)

    def _inbox(self, feed: Feed, name: str, columns: Columns) -> DataFrame:
        spark = self.warehouse.spark
        inbox = f"{self.inboxes}/{name}"
        if self.csv:
            archive = BatchLog(spark, f"{self.folder}/archives/{name}/rows", columns)
            storage.make_folder(spark, archive.folder)
            ingest_new_files(
                inbox,
                archive,
                f"{self.folder}/archives/{name}/checkpoint",
                feed.defaults,
            )
            inbox = archive.folder
        return read_parquet_stream(spark, inbox, columns, self.batch_bytes)
