"""Insert-only city, item and customer dimensions. An existing id is never updated or given another name."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tillhouse.operators.joins import filter_keys_not_in
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.schemas import CITIES, CUSTOMERS, ITEMS, MART, TableSpec
from tillhouse.scratch import materialize, materialize_as_table
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dimension:
    """A dimension derived from orders: one member per distinct key and names, with the maximum of other attributes.

    ``referenced`` marks a dimension that a fact table references by foreign key. Its duplicate keys are recorded in
    ``repeats``, and an existing null key must not block new members, or the fact table could never be loaded again.
    """

    spec: TableSpec
    key: str
    names: tuple[str, ...]
    highest: tuple[str, ...] = ()
    referenced: bool = False

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.names, *self.highest]

    @property
    def repeats(self) -> TableSpec:
        """The spec of the table that records this dimension's duplicate keys."""
        return TableSpec(
            MART, f"{self.spec.name}_repeats", {self.key: "bigint", "count": "bigint"}
        )

    def members(self, orders: DataFrame) -> DataFrame:
        """Extract the distinct members from orders for each ``added_on`` date."""
        group_columns = [self.key, *self.names, "added_on"]
        if not self.highest:
            return orders.select(*group_columns).distinct()
        return orders.groupBy(*group_columns).agg(
            *(F.max(name).alias(name) for name in self.highest)
        )

    def unseen(self, members_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return filter_keys_not_in(
            members_df, existing_df, self.key, null_blocks=not self.referenced
        )


CITY = Dimension(CITIES, "city_id", ("city_name",))
ITEM = Dimension(ITEMS, "item_id", ("item_name",), referenced=True)
CUSTOMER = Dimension(
    CUSTOMERS, "customer_id", ("first_name", "last_name"), highest=("city_id",)
)
ORDER_DIMENSIONS = (CITY, ITEM, CUSTOMER)


def extract_dimension_values(orders: DataFrame) -> dict[Dimension, DataFrame]:
    """Extract the distinct values of each dimension's columns and ``added_on`` in a single scan of the orders."""
    columns = list(
        dict.fromkeys(name for dim in ORDER_DIMENSIONS for name in dim.columns)
    )
    exploded_df = orders.withColumn(
        "dimension", explode(lit([dim.spec.name for dim in ORDER_DIMENSIONS]))
    )
    dims_by_column = {
        name: [dim.spec.name for dim in ORDER_DIMENSIONS if name in dim.columns]
        for name in columns
    }
    projections = (
        when(col("dimension").isin(dims_by_column[name]), col(name)).alias(name)
        for name in columns
    )
    values_df = materialize_as_table(
        exploded_df.select("dimension", "added_on", *projections).distinct()
    )
    return {
        dim: values_df.filter(col("dimension") == dim.spec.name)
        for dim in ORDER_DIMENSIONS
    }


def extend_dimension(
    warehouse: Warehouse, dimension: Dimension, orders: DataFrame, day: date
) -> int:
    """Insert members with new ids and return the number inserted. Members are deduplicated before the join."""
    table = warehouse.table(dimension.spec)
    members_df = dimension.members(orders.withColumn("added_on", lit(day)))
    return _insert_members(
        warehouse, dimension, dimension.unseen(members_df, table.read())
    )


def extend_dimension_by_day(
    warehouse: Warehouse, dimension: Dimension, orders: DataFrame
) -> int:
    """Backfill a dimension, with the same result as calling ``extend_dimension`` once per day.

    ``added_on`` is the first run date that includes an order. An id is inserted on the first date it appears, so later
    names and cities must be ignored.
    """
    table = warehouse.table(dimension.spec)
    members_df = materialize(dimension.members(orders))
    num_inserted = 0
    if table.read().isEmpty():
        # Only the initial load into an empty dimension accepts a null id, which can then block all later inserts.
        first_date = members_df.agg(F.min("added_on")).first()[0]
        num_inserted = _insert_members(
            warehouse, dimension, members_df.filter(col("added_on") == first_date)
        )
    new_members_df = materialize(dimension.unseen(members_df, table.read()))
    first_seen_df = with_group_aggregates(
        new_members_df, [dimension.key], first_seen=F.min("added_on")
    )
    return num_inserted + _insert_members(
        warehouse, dimension, first_seen_df.filter(col("added_on") == col("first_seen"))
    )


def find_duplicate_keys(members_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once, with their ``count``."""
    return members_df.dropna(subset=[key]).groupBy(key).count().filter(col("count") > 1)


def _insert_members(
    warehouse: Warehouse, dimension: Dimension, members_df: DataFrame
) -> int:
    table = warehouse.table(dimension.spec)
    columns = [*dimension.columns, "added_on"]
    num_inserted = table.insert_select(members_df.select(*columns), columns)
    if dimension.referenced:
        duplicates_table = warehouse.table(dimension.repeats)
        if num_duplicates := duplicates_table.overwrite(
            find_duplicate_keys(table.read(), dimension.key)
        ):
            logger.warning(
                "%s holds %d ids more than once; %s lists them",
                table.name,
                num_duplicates,
                duplicates_table.name,
            )
    return num_inserted
