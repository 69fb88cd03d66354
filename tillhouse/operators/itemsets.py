"""Exact mining of frequent itemsets up to a maximum size, over baskets of any size.

As in Apriori, candidates are generated by extending frequent itemsets one item at a time (Agrawal and Srikant, "Fast
Algorithms for Mining Association Rules", 1994). MLlib's FP-growth cannot limit the itemset size, so a few identical
baskets of forty items would make it enumerate a trillion subsets.

A narrow basket (few items) is collected into one row, so it yields a bounded number of candidates per item. A wide
basket is never collected: it stays one row per item, and is only checked for itemsets that can still be frequent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    xxhash64,
)

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.scratch import materialize

MAX_NARROW_BASKET_ITEMS = 64


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    narrow_items: int = MAX_NARROW_BASKET_ITEMS,
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    Each result row has an ascending ``items`` array and its support count in ``baskets``. ``basket_items`` has one
    row per ``basket`` and ``item``. It is read twice, so materialize it if it is expensive to compute.
    """
    pruned = _prune_and_size_baskets(basket_items, min_baskets)
    narrow_df = pruned.filter(col("size").between(2, narrow_items))
    wide_df = pruned.filter(col("size") > narrow_items).select("basket", "item")

    baskets = narrow_df.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("rest")
    )
    baskets = materialize(baskets.groupBy("rest").agg(count("*").alias("baskets")))
    # Each basket's candidate itemsets of the current size, starting with pairs.
    narrow_sets = _extend_narrow_itemsets(
        _extend_narrow_itemsets(baskets.withColumn("items", F.slice("rest", 1, 0)))
    )
    wide_sets = (
        None
        if wide_df.isEmpty()
        else _generate_wide_pairs(wide_df, narrow_sets, min_baskets, narrow_items)
    )
    levels = [_filter_by_support(narrow_sets, wide_sets, min_baskets)]
    for _ in range(2, max_size):
        narrow_sets = _extend_narrow_itemsets(
            narrow_sets.filter(size("rest") > 0).join(levels[-1], "items", "left_semi")
        )
        if wide_sets is not None:
            wide_sets = _extend_wide_itemsets(
                wide_df,
                materialize(wide_sets.join(levels[-1], "items", "left_semi")),
                levels[0],
            )
        levels.append(_filter_by_support(narrow_sets, wide_sets, min_baskets))
    return union_by_name(levels)


def _filter_by_support(
    narrow_sets: DataFrame, wide_sets: DataFrame | None, min_baskets: int
) -> DataFrame:
    candidates = (
        narrow_sets
        if wide_sets is None
        else union_by_name([narrow_sets, wide_sets.withColumn("baskets", lit(1))])
    )
    support_counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
    return materialize(support_counts.filter(col("baskets") >= min_baskets))


def _prune_and_size_baskets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Drop items below the minimum support and add each basket's remaining item count as ``size``."""
    with_support = with_group_aggregates(basket_items, ["item"], holders=count("*"))
    frequent = materialize(
        with_support.filter(col("holders") >= min_baskets).select("basket", "item")
    )
    return materialize(with_group_aggregates(frequent, ["basket"], size=count("*")))


def _extend_narrow_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each item that sorts after it in its narrow basket."""
    exploded = itemsets.select(
        "items", "rest", "baskets", posexplode("rest").alias("position", "item")
    )
    return exploded.select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        "baskets",
    )


def _generate_wide_pairs(
    wide_df: DataFrame, narrow_pairs: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Generate the candidate pairs of each wide basket.

    If an item is infrequent among wide baskets, a frequent pair containing it must also occur in a narrow basket, so
    only those pairs are looked up for that item. The remaining items are self-joined in tiles of bounded size.
    """
    frequent = _prune_and_size_baskets(wide_df, min_baskets)
    both_orderings = stack(
        lit(2), _item_at(1), _item_at(2), _item_at(2), _item_at(1)
    ).alias("item", "partner")
    pairs_by_item = (
        narrow_pairs.select("items").distinct().select("items", both_orderings)
    )
    infrequent = wide_df.join(frequent, ["basket", "item"], "left_anti")
    lookup_pairs = _filter_candidates_in_basket(
        wide_df, infrequent.join(pairs_by_item, "item")
    ).distinct()

    num_tiles = ceil(col("size") / tile_size)
    tiles = frequent.groupBy(
        "basket",
        num_tiles.alias("tiles"),
        pmod(xxhash64("item"), num_tiles).alias("tile"),
    ).agg(collect_list("item").alias("piece"))
    tile_ids = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    joined_tiles = tiles.select("basket", col("piece").alias("lows"), tile_ids).join(
        tiles, ["basket", "tile"]
    )
    # Tiles are small until exploded, so repartition across all tasks instead of letting Spark coalesce by size.
    tiled_pairs = (
        joined_tiles.repartition(
            int(wide_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "lows",
            "piece",
            "basket",
        )
        .withColumn("low", explode("lows"))
        .withColumn("high", explode("piece"))
        .filter(col("low") < col("high"))
    )
    return lookup_pairs.unionByName(
        tiled_pairs.select("basket", array("low", "high").alias("items"))
    )


def _extend_wide_itemsets(
    wide_df: DataFrame, itemsets: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Extend each itemset with each larger item in its wide basket that forms a frequent pair with its last item."""
    extensions = frequent_pairs.select(
        _item_at(1).alias("highest"), _item_at(2).alias("partner")
    )
    candidates = itemsets.withColumn("highest", _item_at(-1)).join(
        extensions, "highest"
    )
    return _filter_candidates_in_basket(
        wide_df, candidates.withColumn("items", array_append("items", col("partner")))
    )


def _filter_candidates_in_basket(
    wide_df: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidates whose ``partner`` item is in their basket."""
    return candidates.join(
        wide_df.toDF("basket", "partner"), ["basket", "partner"], "left_semi"
    ).select("basket", "items")


def _item_at(position: int) -> Column:
    return element_at("items", position)
