"""Summary tables maintained incrementally by streaming queries.

These tables accept arbitrarily late data, so they use no watermark. Each is stored in one folder with its checkpoint:
``catch_up`` processes the data that has arrived since the last call, and ``read`` returns the current snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.aggregates import to_money, only_if
from tillhouse.functions.dates import as_date, explode_date_range, hour_start, minutes
from tillhouse.functions.orders import is_refund, is_shipped, signed_amount
from tillhouse.mart.calendar import with_date_id
from tillhouse.mart.retention import CustomerGroup, define_customer_groups
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.temporal import (
    merge_intervals,
    get_slot_endpoints,
    aggregate_within_intervals,
)
from tillhouse.quality.checks import not_null_check, check_status
from tillhouse.reports.activity import CART_ACTION, SESSION_GAP_MINUTES
from tillhouse.schemas import ACTIVITY, AUDIT, TOTAL_TYPE
from tillhouse.scratch import materialize
from tillhouse.streaming.batches import (
    process_available,
    process_deduplicated,
    read_parquet_stream,
)
from tillhouse.streaming.tables import BatchLog, KeyedTable

CART_TIMEOUT_MINUTES = 60


class DailySales:
    """Line count, refund count and net revenue per day and city. Late orders update the totals for their sale date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            {"sale_date": "date", "city_id": "bigint"},
            {
                "line_count": "bigint",
                "refund_count": "bigint",
                "net_revenue": TOTAL_TYPE,
            },
        )

    def catch_up(self, orders: DataFrame) -> None:
        lines = orders.select(
            "id",
            "uniq_id",
            as_date().alias("sale_date"),
            "city_id",
            is_refund().cast("int").alias("refund_count"),
            zeroifnull(signed_amount()).alias("net_revenue"),
        )
        process_deduplicated(
            lines.withColumn("line_count", lit(1)), self._checkpoint, self._update
        )

    def read(self, calendar: DataFrame) -> DataFrame:
        return with_date_id(self._totals.read(), calendar).select(
            *self._totals.keys, "date_id", *self._totals.values
        )

    def _update(self, lines: DataFrame, batch_id: int) -> None:
        self._totals.add(lines.dropna(subset=["sale_date"]), batch_id)


class ItemRetention:
    """New, returning and refunding customers per item, across all orders processed so far.

    One stream aggregates new orders into deltas per item-customer pair, and a second keeps each pair's running totals
    as state. When a pair changes, its previous contribution is subtracted from the item's totals and the new one is
    added. This avoids rescanning unchanged pairs or all the customers of a popular item.
    """

    _PAIR = ["item_id", "customer_id"]
    _SUMS = {
        "lines": "bigint",
        "refunds": "bigint",
        "amounts": "bigint",
        "net": TOTAL_TYPE,
    }

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._groups = define_customer_groups(col("lines"), col("refunds"))
        changes_schema = {
            **dict.fromkeys([*self._PAIR, "arrival"], "bigint"),
            **self._SUMS,
        }
        self._changes = BatchLog(spark, f"{folder}/changes", changes_schema)
        self._applied = BatchLog(spark, f"{folder}/applied", {"arrival": "bigint"})
        measures = {}
        for group in self._groups:
            measures |= {
                group.count: "bigint",
                group.revenue: TOTAL_TYPE,
                self._paying(group): "bigint",
            }
        self._items = KeyedTable(
            spark, f"{folder}/items", {"item_id": "bigint"}, measures
        )

    def catch_up(self, orders: DataFrame) -> None:
        lines = orders.select("id", "uniq_id", *self._PAIR, "status", "payment_amount")
        process_deduplicated(lines, f"{self._folder}/checkpoint", self._log_changes)
        if self._changes.batch_ids():
            changes = read_parquet_stream(
                orders.sparkSession,
                self._changes.folder,
                self._changes.spec.columns,
                None,
            )
            pair_totals = changes.groupBy(*self._PAIR).agg(
                F.max("arrival").alias("arrival"), *self._sums()
            )
            process_available(pair_totals, f"{self._folder}/pairs", self._update)

    def read(self) -> DataFrame:
        return self._items.read().select(
            "item_id",
            *(group.count for group in self._groups),
            *(
                only_if(col(self._paying(group)) > 0, group.revenue).alias(
                    group.revenue
                )
                for group in self._groups
            ),
        )

    def _log_changes(self, lines: DataFrame, batch_id: int) -> None:
        changes = lines.dropna(subset=self._PAIR).groupBy(
            *self._PAIR, lit(batch_id).alias("arrival")
        )
        changes = changes.agg(
            count("*").alias("lines"),
            count_if(is_refund()).alias("refunds"),
            count("payment_amount").alias("amounts"),
            zeroifnull(F.sum(signed_amount())).alias("net"),
        )
        self._changes.write(changes, batch_id)

    def _sums(self, sign: Column | int = 1) -> list[Column]:
        return [
            F.sum(col(name) * sign).cast(dtype).alias(name)
            for name, dtype in self._SUMS.items()
        ]

    def _update(self, after: DataFrame, batch_id: int) -> None:
        """Update the item totals from ``after``, which holds the new totals of the changed pairs.

        Each pair's previous totals are derived by subtracting the deltas logged since the last batch.
        """
        last_applied = (
            self._applied.read([batch_id - 1]).first().arrival if batch_id else -1
        )
        latest_arrival = after.agg(
            coalesce(F.max("arrival"), lit(last_applied)).alias("arrival")
        )
        self._applied.write(latest_arrival, batch_id)
        changes = self._changes.read(
            range(last_applied + 1, latest_arrival.first().arrival + 1)
        )
        sign = when(isnull("batch_id"), 1).otherwise(-1)
        before = (
            union_by_name([after, changes]).groupBy(*self._PAIR).agg(*self._sums(sign))
        )
        deltas = [
            after.select("item_id", *self._contribution(1)),
            before.select("item_id", *self._contribution(-1)),
        ]
        self._items.add(materialize(union_by_name(deltas)), batch_id)

    def _contribution(self, sign: int) -> list[Column]:
        columns = []
        for group in self._groups:
            weight = group.member.cast("int") * sign
            columns += [
                weight.alias(group.count),
                (weight * to_money("net")).alias(group.revenue),
                (weight * (col("amounts") > 0).cast("int")).alias(self._paying(group)),
            ]
        return columns

    @staticmethod
    def _paying(group: CustomerGroup) -> str:
        """Return the name of the column that counts a group's customers with a non-null amount.

        The count distinguishes zero revenue from null revenue.
        """
        return f"{group.count}_with_amount"


class QualityMonitor:
    """The current result of the null-customer check for each hour of site activity."""

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._audit = KeyedTable(
            spark,
            f"{folder}/audit",
            {"hour_start": "timestamp_ntz"},
            {
                "dq_check_name": "string",
                "row_count": "bigint",
                "null_customers": "bigint",
                "null_keys": "bigint",
                "dq_check_result": AUDIT.columns["dq_check_result"],
            },
        )

    def catch_up(self, activity: DataFrame) -> None:
        check = not_null_check(ACTIVITY.name)
        hourly_results = activity.groupBy(hour_start().alias("hour_start")).agg(
            lit(check.name).alias("dq_check_name"),
            count("*").alias("row_count"),
            check.observed.alias("null_customers"),
            count_if(isnull("uniq_id")).alias("null_keys"),
            check_status(check.passes),
        )
        process_available(hourly_results, self._checkpoint, self._audit.upsert)

    def read(self) -> DataFrame:
        return self._audit.read()


class Sessions:
    """Customer sessions on the site, including open ones. A late event can merge two sessions into one.

    Sessions are split at midnight and partitioned by day, so a batch reads only the days its events fall on, regardless
    of session length. The segments are merged again on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        self._checkpoint = f"{folder}/checkpoint"
        self._gap_minutes = gap_minutes
        self._sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            {"customer_id": "bigint", "session_start": "timestamp_ntz", "day": "date"},
            {
                "session_end": "timestamp_ntz",
                "event_count": "bigint",
                "cart_count": "bigint",
            },
            day="day",
        )

    def catch_up(self, activity: DataFrame) -> None:
        cart_count = (
            col("action_name").eqNullSafe(CART_ACTION).cast("int").alias("cart_count")
        )
        events = activity.select(
            "id", "uniq_id", "customer_id", "date_time", cart_count
        )
        process_deduplicated(events, self._checkpoint, self._update)

    def read(self) -> DataFrame:
        return self._merged(self._sessions.read())

    def _merged(
        self,
        sessions: DataFrame,
        *,
        within: Sequence[str] = (),
        sums: Sequence[str] = (),
    ) -> DataFrame:
        keys = ["customer_id", *within]
        sums = ["event_count", "cart_count", *sums]
        return merge_intervals(
            sessions, keys, "session_start", "session_end", self._gap_minutes, sums
        )

    def _update(self, events: DataFrame, batch_id: int) -> None:
        """Merge each event, as a zero-length session, with the stored sessions for the same customer and day."""
        events = events.dropna(subset=["customer_id", "date_time"]).withColumn(
            "day", as_date()
        )
        ts, one = col("date_time"), lit(1)
        incoming = events.withColumns(
            {"session_start": ts, "session_end": ts, "event_count": one, "new": one}
        )
        stored = self._sessions.lookup(events, batch_id, on=["customer_id", "day"])
        merged = materialize(
            self._merged(
                union_by_name([incoming, stored]), within=["day"], sums=["new"]
            )
        )
        superseded = stored.join(merged, self._sessions.keys, "left_anti")
        self._sessions.upsert(
            merged.filter(col("new") > 0).drop("new"), batch_id, deleted=superseded
        )


class AbandonedCarts:
    """Cart events not yet matched to a shipped order for the same customer and item within the timeout.

    Orders may arrive before their cart event or long after it, so new carts are matched against all orders so far, and
    stored unmatched carts against each batch's new orders. Both tables are partitioned by day, and only the days that
    overlap the timeout window are read.
    """

    _PAIR = ["customer_id", "item_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patience_minutes: int = CART_TIMEOUT_MINUTES,
    ):
        self._checkpoint = f"{folder}/checkpoint"
        self._patience = patience_minutes
        key_schema = {**dict.fromkeys(self._PAIR, "bigint"), "day": "date"}
        ts_type = "timestamp_ntz"
        self._orders = KeyedTable(
            spark,
            f"{folder}/orders",
            {**key_schema, "ordered_at": ts_type},
            {},
            day="day",
        )
        cart_key_schema = {"uniq_id": "string", **key_schema}
        self._carts = KeyedTable(
            spark, f"{folder}/carts", cart_key_schema, {"date_time": ts_type}, day="day"
        )

    def catch_up(self, activity: DataFrame, orders: DataFrame) -> None:
        def tag_source(df: DataFrame, is_order: bool, is_relevant: Column) -> DataFrame:
            """Tag rows with their source. Irrelevant rows keep their deduplication key, but their values are nulled."""
            values = (
                when(is_relevant, col(name)).alias(name)
                for name in (*self._PAIR, "date_time")
            )
            return df.select("id", "uniq_id", *values, lit(is_order).alias("is_order"))

        events = tag_source(activity, False, col("action_name") == CART_ACTION).union(
            tag_source(orders, True, is_shipped())
        )
        is_complete = (
            isnotnull("customer_id") & isnotnull("item_id") & isnotnull("date_time")
        )
        process_deduplicated(
            events,
            self._checkpoint,
            self._update,
            ["is_order", "uniq_id"],
            wanted=is_complete,
        )

    def read(self) -> DataFrame:
        return self._carts.read().drop("day")

    def _update(self, events: DataFrame, batch_id: int) -> None:
        carts = events.filter("NOT is_order").select(
            "uniq_id", *self._PAIR, as_date().alias("day"), "date_time"
        )
        orders = get_slot_endpoints(
            events.filter("is_order"), self._PAIR, "date_time", self._patience
        ).withColumn("day", as_date())
        orders = materialize(orders.withColumnRenamed("date_time", "ordered_at"))
        self._orders.upsert(orders, batch_id)

        incoming = self._with_orders(
            carts,
            self._near(self._orders, carts, "date_time", self._patience, batch_id + 1),
        )
        stored = self._with_orders(
            self._near(self._carts, orders, "ordered_at", -self._patience, batch_id),
            orders,
        )
        has_order = col("orders") > 0
        self._carts.upsert(
            incoming.filter(~has_order).drop("orders"),
            batch_id,
            deleted=stored.filter(has_order),
        )

    def _near(
        self,
        table: KeyedTable,
        df: DataFrame,
        at: str,
        offset_minutes: int,
        before: int,
    ) -> DataFrame:
        """Look up stored rows for the customer-item pairs in ``df`` on the days from ``at`` to ``at`` plus the offset.

        The lookup is inexact and may return a few extra rows.
        """
        days = explode_date_range(
            as_date(at), as_date(col(at) + minutes(offset_minutes))
        ).alias("day")
        return table.lookup(
            df.select(*self._PAIR, days), before, on=[*self._PAIR, "day"], exact=False
        )

    def _with_orders(self, carts: DataFrame, orders: DataFrame) -> DataFrame:
        interval = (col("date_time"), col("date_time") + minutes(self._patience))
        return aggregate_within_intervals(
            carts,
            orders.drop("day"),
            self._PAIR,
            interval,
            "ordered_at",
            self._patience,
            orders=count("ordered_at"),
        )
