"""Market basket analysis and next-purchase ranking. A basket is the set of items in one checkout."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
)

from tillhouse.functions.orders import is_purchase
from tillhouse.operators.graph import page_rank
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.skew import latest, with_running_aggregates_per_key
from tillhouse.scratch import materialize

MIN_BUNDLE_SUPPORT = Fraction(2, 10_000)


def filter_item_purchases(orders: DataFrame) -> DataFrame:
    """Return shipped order lines with a non-null customer, item and timestamp."""
    return orders.filter(is_purchase() & isnotnull("item_id"))


def find_item_pairs(orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` baskets, with confidence in each direction and lift."""
    basket_items, total_baskets = _get_basket_items(orders)
    pairs = find_frequent_itemsets(basket_items, min_baskets, max_size=2).select(
        col("items")[0].alias("item_a"),
        col("items")[1].alias("item_b"),
        col("baskets").alias("basket_count"),
    )
    item_counts = basket_items.groupBy("item").count()
    pair_count = col("basket_count").cast("double")
    return (
        pairs.join(item_counts.toDF("item_a", "with_a"), "item_a")
        .join(item_counts.toDF("item_b", "with_b"), "item_b")
        .select(
            *pairs.columns,
            (pair_count / col("with_a")).alias("confidence_a"),
            (pair_count / col("with_b")).alias("confidence_b"),
            (
                pair_count
                * total_baskets
                / (col("with_a").cast("double") * col("with_b"))
            ).alias("lift"),
        )
    )


def find_item_bundles(
    orders: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = MIN_BUNDLE_SUPPORT,
) -> DataFrame:
    """Find all frequent itemsets of two to ``max_size`` items that meet both ``min_baskets`` and ``min_support``."""
    basket_items, total_baskets = _get_basket_items(orders)
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    return find_frequent_itemsets(basket_items, min_count, max_size).select(
        col("items").alias("item_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )


def rank_next_purchases(orders: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each item's PageRank on the graph of transitions between a customer's consecutive purchases."""
    purchases = filter_item_purchases(orders).select(
        "customer_id", "date_time", "id", "item_id"
    )
    transitions = with_running_aggregates_per_key(
        purchases, ["customer_id"], ["date_time", "id"], previous=latest(col("item_id"))
    )
    # A first purchase or a repeat of the previous item becomes a zero-weight self-loop, keeping the item in the graph.
    edges = transitions.groupBy(
        coalesce("previous", "item_id").alias("source"), col("item_id").alias("target")
    ).agg(count_if(col("previous") != col("item_id")).alias("weight"))
    return page_rank(edges, damping).withColumnRenamed("node", "item_id")


def _get_basket_items(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the total number of baskets."""
    basket_key = struct("customer_id", "date_time").alias("basket")
    basket_items = materialize(
        filter_item_purchases(orders)
        .select(basket_key, col("item_id").alias("item"))
        .distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()
