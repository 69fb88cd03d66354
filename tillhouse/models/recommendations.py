"""Item-to-item recommendations.

An item's score for a customer is its popularity plus its mean affinity to the items that the customer has purchased.
Affinity is learned from links between consecutive purchases, which needs one link per purchase instead of all pairs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    stack,
    try_divide,
    zeroifnull,
)

from tillhouse.functions.aggregates import sum_counts
from tillhouse.functions.dates import as_timestamp
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.skew import (
    latest,
    salted_join,
    total,
    with_group_aggregates,
    with_running_aggregates,
    with_running_aggregates_per_key,
)
from tillhouse.reports.baskets import filter_item_purchases
from tillhouse.scratch import materialize

# Pseudo-count added to each item's link total, so that a rare item's few links do not dominate the scores.
PRIOR_LINKS = 20
MIN_AFFINITY = 0.01
MIN_LINKS = 2
# Round scores so that floating-point error from summation order does not break ties.
SCORE_DIGITS = 12


def recommend_items(
    orders: DataFrame,
    cutoff: date,
    top_k: int = 10,
    min_affinity: float = MIN_AFFINITY,
    min_links: int = MIN_LINKS,
) -> DataFrame:
    """Recommend the ``top_k`` items that each existing buyer has not purchased, using purchases before the cutoff.

    The model is sparse: item pairs purchased consecutively fewer than ``min_links`` times, or with affinity below
    ``min_affinity``, are treated as unrelated. Each item therefore has at most ``1 / min_affinity`` related items.

    The result is equivalent to scoring every item for every customer. An item without affinity is scored on popularity
    alone, so for a customer with n purchased items it is a candidate only if among the ``top_k`` + n most popular.
    """
    purchases = filter_item_purchases(orders).filter(
        col("date_time") < as_timestamp(cutoff)
    )
    sequences = with_running_aggregates_per_key(
        purchases.select("customer_id", "date_time", "id", "item_id"),
        ["customer_id"],
        ["date_time", "id"],
        previous=latest(col("item_id")),
    )
    purchased = materialize(sequences.select("customer_id", "item_id").distinct())
    popularity = _compute_popularity(purchased)

    affinities = _compute_affinities(sequences, min_affinity, min_links).join(
        popularity.drop("rank"), "item_id"
    )
    sources = with_group_aggregates(
        purchased, ["customer_id"], owns=count("*")
    ).withColumnRenamed("item_id", "source")
    related = salted_join(materialize(sources), affinities, ["source"])
    related = related.select(
        "customer_id", "item_id", "popularity", expr("affinity / owns AS affinity")
    )
    ranks = explode(sequence(lit(0), col("count") + top_k - 1)).alias("rank")
    fallback = salted_join(
        purchased.groupBy("customer_id").count().select("customer_id", ranks),
        popularity,
        ["rank"],
    )
    score = F.round(F.max("popularity") + zeroifnull(F.sum("affinity")), SCORE_DIGITS)
    candidates = (
        union_by_name([related, fallback, purchased.withColumn("owned", lit(True))])
        .groupBy("customer_id", "item_id")
        .agg(score.alias("score"), count("owned").alias("owned"))
        .filter(col("owned") == 0)
    )
    top_items = top_n_per_group(
        candidates, ["customer_id"], [desc("score"), "item_id"], top_k
    )
    return top_items.select("customer_id", "place", "item_id", "score")


def _compute_popularity(pairs: DataFrame) -> DataFrame:
    """Compute each item's share of all customer-item pairs and its zero-based ``rank``."""
    ranked = with_running_aggregates(
        pairs.groupBy("item_id").count(),
        [],
        [desc("count"), "item_id"],
        rank=total(lit(1)),
    )
    share = try_divide("count", lit(pairs.count()))
    return materialize(ranked.select("item_id", "rank", share.alias("popularity")))


def _compute_affinities(
    sequences: DataFrame, min_affinity: float, min_links: int
) -> DataFrame:
    """Compute the smoothed share of a ``source`` item's links to ``item_id``, in excess of that expected by chance."""
    transitions = sequences.filter(col("previous") != col("item_id"))
    edges = stack(lit(2), "previous", "item_id", "item_id", "previous").alias(
        "source", "item_id"
    )
    links = materialize(
        transitions.select(edges)
        .groupBy("source", "item_id")
        .agg(count("*").alias("links"))
    )
    degrees = links.groupBy("source").agg(F.sum("links"))
    total_links = links.agg(sum_counts("links")).first()[0]

    expected_links = col("source_links") * try_divide("item_links", lit(total_links))
    return (
        links.filter(col("links") >= min_links)
        .join(degrees.toDF("source", "source_links"), "source")
        .join(degrees.toDF("item_id", "item_links"), "item_id")
        .withColumn(
            "affinity",
            (col("links") - expected_links) / (col("source_links") + PRIOR_LINKS),
        )
        .filter(col("affinity") >= min_affinity)
        .select("source", "item_id", "affinity")
    )
