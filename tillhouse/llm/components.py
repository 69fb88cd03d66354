"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Between global passes over the edges, each task also runs the steps to convergence on bounded local batches. Like a
map-side combine, this does not change the result and eliminates most of the passes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack, when

from tillhouse.llm.batches import Batches, coalesce_batches
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.scratch import materialize_as_table

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, num_edges: int, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node connected to it. Minimum nodes themselves are omitted.

    ``links`` has about ``num_edges`` rows, each an edge from a long ``node`` to a smaller one in ``component``. Edges
    are spread over at least the session's default parallelism; range partitioning keeps most of a star in one task.
    """
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_edges / links_per_task),
    )
    while True:
        links = links.repartitionByRange(num_partitions, "component", "node")
        links = materialize_as_table(
            links.mapInArrow(
                partial(_contract_partition_edges, links_per_task),
                "node long, component long",
            )
        )
        node_stats = (
            _symmetrize_edges(links)
            .groupBy("centre")
            .agg(count("*").alias("links"), F.min("neighbour").alias("low"))
        )
        if not node_stats.filter("low < centre AND links > 1").count():
            return links
        links = _small_star(materialize_as_table(_large_star(links)))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.select(
        stack(lit(2), "node", "component", "component", "node").alias(
            "centre", "neighbour"
        )
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(links), ["centre"], lowest=F.min(least("centre", "neighbour"))
    )
    return (
        edges_with_min.filter("neighbour > centre")
        .select("neighbour", "lowest")
        .toDF("node", "component")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_aggregates(links, ["node"], lowest=F.min("component"))
    source_node = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    return (
        edges_with_min.select(source_node, "lowest")
        .toDF("node", "component")
        .distinct()
    )


def _contract_partition_edges(
    links_per_task: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    return map(_contract_to_stars, coalesce_batches(batches, links_per_task))


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    node_ids, (high, low) = np.unique(
        np.array([column.to_numpy() for column in links.columns]), return_inverse=True
    )

    def find_min_neighbours() -> np.ndarray:
        lowest = np.arange(len(node_ids))
        np.minimum.at(lowest, high, low)
        return lowest

    prev_edges, edges = None, np.unique(high * len(node_ids) + low)
    while not np.array_equal(prev_edges, edges):
        high, low = np.divmod(edges, len(node_ids))
        low = find_min_neighbours()[low]
        lowest = find_min_neighbours()[high]
        prev_edges, edges = edges, np.unique(
            np.where(low == lowest, high, low) * len(node_ids) + lowest
        )
    return pa.record_batch(
        [node_ids[endpoints] for endpoints in np.divmod(edges, len(node_ids))],
        ["node", "component"],
    )
