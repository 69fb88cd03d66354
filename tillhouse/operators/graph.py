"""Graph algorithms as joins and aggregations over edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.operators.skew import with_group_aggregates
from tillhouse.scratch import materialize, materialize_as_table

STEPS_PER_CHECKPOINT = 6
MAX_UNSALTED_NODES = 100_000
NUM_SALTS = 32


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected to it. These root nodes are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of edges never grows, and a chain of n nodes needs about log n iterations.
    """
    star_edges = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("component"),
    )
    star_edges = materialize(
        star_edges.filter(col("node") != col("component")).distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = _small_star(_large_star(star_edges))
    return star_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], lowest=F.min(least("centre", "neighbour"))
    )
    larger_neighbours = neighbours.filter(col("neighbour") > col("centre"))
    return materialize(
        larger_neighbours.select(
            col("neighbour").alias("node"), col("lowest").alias("component")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["node"], lowest=F.min("component")
    )
    node = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    return materialize_as_table(
        smaller_neighbours.select(
            node.alias("node"), col("lowest").alias("component")
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("links"), F.min("neighbour").alias("low"))
    )
    return degrees.filter((col("low") < col("centre")) & (col("links") > 1)).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("node", "component")
        .union(edges.select("component", "node"))
        .toDF("centre", "neighbour")
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    unsalted_nodes: int = MAX_UNSALTED_NODES,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight`` columns.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node (no outgoing
    weight), it teleports to a random node. An edge of weight 0 only adds its endpoints as nodes. Iteration stops when
    the L1 change in scores between checkpoints is below ``tolerance``. The teleport term is computed once per
    checkpoint and the scores are normalized to sum to 1, which preserves the fixed point and lets the steps between
    checkpoints run as one query plan.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1")
    transitions = _build_transitions(materialize(edges), damping)
    dangling_flags = transitions.groupBy(col("source").alias("node")).agg(
        (F.max("chance") == 0).alias("dead_end")
    )
    ranks = materialize(
        dangling_flags.withColumns({"score": lit(1.0), "before": lit(0.0)})
    )
    while True:
        node_count, total_mass, dangling_mass, l1_delta = ranks.agg(
            count("*"),
            F.sum("score"),
            F.sum(col("score") * col("dead_end").cast("int")),
            F.sum(F.abs(col("score") - col("before"))),
        ).first()
        ranks = ranks.select(
            "node", "dead_end", (col("score") / lit(total_mass)).alias("score")
        )
        if node_count == 0 or l1_delta < tolerance:
            return ranks.select("node", "score")

        teleport_score = (
            1 - damping + damping * dangling_mass / total_mass
        ) / node_count
        scores = ranks
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = _with_source_score(
                transitions, scores, few=node_count <= unsalted_nodes
            )
            new_score = F.sum(col("chance") * col("score")) + teleport_score
            scores = contributions.groupBy(col("target").alias("node")).agg(
                new_score.alias("score")
            )
        ranks = materialize(
            scores.join(ranks.withColumnRenamed("score", "before"), "node")
        )


def _with_source_score(
    transitions: DataFrame, scores: DataFrame, few: bool
) -> DataFrame:
    """Join each transition to its source node's score.

    A hub has up to one edge per node, so the join is salted to avoid skew unless the graph has ``few`` nodes.
    """
    scores = scores.select(col("node").alias("source"), "score")
    if few:
        return transitions.join(scores, "source")
    salted = transitions.withColumn("salt", pmod(F.hash("target"), lit(NUM_SALTS)))
    return salted.join(
        scores.withColumn("salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))),
        ["source", "salt"],
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability. Zero-weight self-loops keep every node in every iteration."""
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    self_loops = nodes.select(
        "source", col("source").alias("target"), lit(0).alias("weight")
    )
    weighted = with_group_aggregates(
        edges.unionByName(self_loops), ["source"], outgoing=F.sum("weight")
    )
    probability = when(
        col("outgoing") > 0, damping * col("weight") / col("outgoing")
    ).otherwise(0.0)
    return materialize(weighted.select("source", "target", probability.alias("chance")))
