"""Cluster similar texts using banded LSH sketches, without enumerating all pairs in any bucket.

Two nodes share an edge if their sketches match in some band, pass the full-sketch filter, and their texts are verified
as similar. Edges within a component are redundant, which keeps large clusters of near duplicates cheap:

1. Compare each bucket's members with its lowest node only. This is linear and connects most near duplicates.
2. In buckets that still span several components, compare members of different components so that no edge is missed.
   In hot buckets, nodes that provably match none of the others can be pruned first.

Both passes work in tiles of about ``2 * tile_nodes`` nodes, so a hot bucket is spread over many tasks. A text is
shuffled once to each tile in which its sketch has a candidate match, not once per pair.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.batches import (
    Batches,
    binary_as_rows,
    group_offsets,
    map_batches,
    sizes_to_offsets,
    ranges,
    iter_text_slices,
    rebatch_by_group,
)
from tillhouse.llm.buckets import find_bucket_collisions
from tillhouse.llm.components import connected_components
from tillhouse.operators.joins import flag_shared_keys, maybe_sharing_keys
from tillhouse.operators.ranking import keep_first
from tillhouse.scratch import materialize_as_table, materialize_with_metric

TILE_NODES = 128
HOT_BUCKET_SLICES = 4

_NO_SIDE = -1
_SLICE_BYTES = 1 << 17

TextLookup = Callable[[DataFrame], DataFrame]


class SimilarityMeasure(Protocol):
    """Interface for deciding whether two texts are similar."""

    bands: int
    band_bytes: int

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of sketches is close enough for the texts to be compared."""

    def prepare(self, texts: pa.StringArray) -> Sequence[Any]:
        """Convert each text to the representation that ``confirm_each`` expects."""

    def confirm_each(self, lefts: Sequence[Any], rights: Sequence[Any]) -> np.ndarray:
        """Return whether each pair of prepared texts is similar."""


def cluster_similar_nodes(
    nodes: DataFrame,
    lookup_texts: TextLookup,
    likeness: SimilarityMeasure,
    tile_nodes: int = TILE_NODES,
    find_isolated: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each ``node`` to its ``component``, the lowest node connected to it. These root nodes get no row.

    ``nodes`` holds a unique long ``node``, its binary ``sketch`` and its ``origin``, and should be materialized.
    ``lookup_texts`` is called a few times to fetch ``origin`` and ``text`` for given origins; it may return extra rows.
    ``find_isolated`` takes rows of ``node`` and ``text``, and returns nodes that match none of the other rows.
    """
    members = materialize_as_table(
        find_bucket_collisions(nodes, likeness.bands, likeness.band_bytes)
    )
    nodes = materialize_as_table(
        maybe_sharing_keys(nodes, members, ["node"]).select("node", "sketch", "origin")
    )
    star_edges, star_count = _find_verified_edges(
        _build_star_tiles(members, tile_nodes), nodes, lookup_texts, likeness
    )
    components = connected_components(star_edges, star_count)

    members = members.filter("node != pivot AND size > 2").join(
        components, "node", "left"
    )
    members = materialize_as_table(
        members.withColumn("component", coalesce("component", "node"))
    )
    unresolved, max_slices = _find_unresolved_buckets(members, tile_nodes)
    if find_isolated and max_slices > HOT_BUCKET_SLICES:
        members = flag_shared_keys(
            members,
            unresolved.filter(col("outside") > HOT_BUCKET_SLICES),
            ["bucket"],
            "in_crowd",
        )
        hot_bucket_nodes = nodes.join(
            members.filter("in_crowd"), "node", "left_semi"
        ).select("node", "origin")
        isolated_nodes = find_isolated(
            _with_text(hot_bucket_nodes, lookup_texts)
        ).withColumn("in_crowd", lit(True))
        members = materialize_as_table(
            members.join(isolated_nodes, ["node", "in_crowd"], "left_anti")
        )
        unresolved, _ = _find_unresolved_buckets(members, tile_nodes)
    cross_edges, cross_count = _find_verified_edges(
        _remaining_tiles(members, unresolved, tile_nodes), nodes, lookup_texts, likeness
    )
    return (
        connected_components(components.union(cross_edges), star_count + cross_count)
        if cross_count
        else components
    )


def _build_star_tiles(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Build tiles that each pair a pivot with a slice of the nodes sharing a bucket with it."""
    pivot_pairs = (
        members.filter("node != pivot")
        .groupBy("pivot", "node")
        .agg(F.max("size").alias("size"))
    )
    pivot_pairs = pivot_pairs.withColumn(
        "tile", xxhash64("pivot", _slice(_count_slices(col("size"), tile_nodes)))
    )
    endpoints = pivot_pairs.select(
        "tile", posexplode(array("pivot", "node")).alias("side", "node")
    ).distinct()
    return endpoints.withColumns({"component": col("node"), "band": lit(0)})


def _find_unresolved_buckets(
    members: DataFrame, tile_nodes: int
) -> tuple[DataFrame, int]:
    """Return the buckets that span several components, and their maximum ``outside`` value.

    ``inside`` and ``outside`` count a bucket's slices inside and outside its ``largest`` component.
    """
    component_counts = members.groupBy("bucket", "size", "component").count()
    buckets = component_counts.groupBy("bucket", "size").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        _count_slices(F.sum("count") - F.max("count"), tile_nodes).alias("outside"),
        _count_slices(F.max("count"), tile_nodes).alias("inside"),
    )
    return materialize_with_metric(
        buckets.filter("outside > 0"), zeroifnull(F.max("outside"))
    )


def _remaining_tiles(
    members: DataFrame, unsettled: DataFrame, tile_nodes: int
) -> DataFrame:
    """Build tiles that pair every slice of a bucket with every slice outside the bucket's largest component."""
    n_salts = _count_slices(col("size"), tile_nodes)
    unsettled = unsettled.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    members = members.withColumn("salt", _slice(n_salts)).join(
        unsettled, ["bucket", "salt"]
    )

    outside = col("outside")
    inside = col("inside")
    in_largest = col("component") == col("largest")
    members = members.withColumn(
        "own", when(in_largest, outside + _slice(inside)).otherwise(_slice(outside))
    )
    paired_slices = sequence(
        lit(0), when(in_largest, outside).otherwise(outside + inside) - 1
    )
    return members.withColumn("other", explode(paired_slices)).select(
        xxhash64("bucket", least("own", "other"), greatest("own", "other")).alias(
            "tile"
        ),
        when(col("own") == col("other"), _NO_SIDE).otherwise(col("own")).alias("side"),
        "node",
        "component",
        "band",
    )


def _count_slices(count: Column, tile_nodes: int) -> Column:
    return ceil(count / tile_nodes).cast("int")


def _slice(n_slices: Column) -> Column:
    return pmod(xxhash64("node"), n_slices).cast("int")


def _find_verified_edges(
    tiles: DataFrame,
    nodes: DataFrame,
    lookup_texts: TextLookup,
    likeness: SimilarityMeasure,
) -> tuple[DataFrame, int]:
    """Return enough edges between components to connect all similar nodes within each tile, and the edge count."""
    origin_type = nodes.schema["origin"].dataType.simpleString()
    schema = f"tile long, node long, component long, origin {origin_type}, partners array<long>"
    candidates = map_batches(
        _partition_by_tile(tiles.join(nodes, "node")),
        partial(_find_candidates, likeness),
        schema,
    )
    candidates, count = materialize_with_metric(candidates, F.count("*"))
    if not count:
        return candidates.select("node", "component"), 0
    candidates_with_text = _partition_by_tile(_with_text(candidates, lookup_texts))
    edges = map_batches(
        candidates_with_text,
        partial(_verify_candidates, likeness),
        "node long, component long",
    )
    return materialize_with_metric(edges, F.count("*"))


def _with_text(df: DataFrame, lookup_texts: TextLookup) -> DataFrame:
    return df.join(
        keep_first(lookup_texts(df.select("origin")), ["origin"], ["origin"]), "origin"
    ).drop("origin")


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "node")


def _find_candidates(
    likeness: SimilarityMeasure, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that belong to a candidate pair, listing each row's lower-numbered candidates in ``partners``."""
    for batch in rebatch_by_group(batches, ["tile"]):
        lower, higher = _generate_candidate_pairs(likeness, batch)
        paired_rows = np.union1d(lower, higher)
        offsets = sizes_to_offsets(
            np.bincount(higher, minlength=len(batch))[paired_rows]
        )
        partners = pa.ListArray.from_arrays(
            offsets, batch["node"].take(lower[np.lexsort((lower, higher))])
        )
        yield batch.select(["tile", "node", "component", "origin"]).take(
            paired_rows
        ).append_column("partners", partners)


def _generate_candidate_pairs(
    likeness: SimilarityMeasure, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of candidate pairs within each tile, scanning one row distance at a time.

    A pair is emitted only for its first matching band.
    """
    sketches = binary_as_rows(batch["sketch"])
    side, component, band = (
        batch[name].to_numpy() for name in ("side", "component", "band")
    )
    offsets = group_offsets(batch, ["tile"])
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(batch))
    pairs = [np.empty((2, 0), np.int64)]
    for distance in range(1, np.diff(offsets).max()):
        rows = rows[rows + distance < tile_ends[rows]]
        is_comparable = (side[rows] != side[rows + distance]) | (side[rows] == _NO_SIDE)
        lower = rows[is_comparable & (component[rows] != component[rows + distance])]
        lower = lower[likeness.plausible(sketches[lower], sketches[lower + distance])]
        byte_matches = (sketches[lower] == sketches[lower + distance]).reshape(
            -1, likeness.bands, likeness.band_bytes
        )
        lower = lower[byte_matches.all(axis=2).argmax(axis=1) >= band[lower]]
        pairs.append(np.stack((lower, lower + distance)))
    return tuple(np.concatenate(pairs, axis=1))


def _verify_candidates(
    likeness: SimilarityMeasure, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Compare the texts of candidate pairs, skipping pairs already connected by verified edges.

    Each round checks twice as many candidates per row, starting with one, so near duplicates need few comparisons.
    """
    for batch in rebatch_by_group(batches, ["tile"]):
        nodes, first_rows = np.unique(batch["node"].to_numpy(), return_index=True)
        texts = batch["text"].take(first_rows)
        prepared = [
            item
            for _, chunk in iter_text_slices(texts, _SLICE_BYTES)
            for item in likeness.prepare(chunk)
        ]
        components, component_idx = np.unique(
            batch["component"].to_numpy()[first_rows], return_inverse=True
        )
        node_idx = np.searchsorted(nodes, batch["node"].to_numpy())
        partner_idx = np.searchsorted(nodes, batch["partners"].flatten().to_numpy())
        counts = batch["partners"].value_lengths().to_numpy()
        parents, roots = list(range(len(components))), np.arange(len(components))
        for round_idx in range(int(counts.max()).bit_length()):
            n_checked = 2**round_idx - 1
            n_to_check = np.clip(counts - n_checked, 0, n_checked + 1)
            pairs = np.stack(
                (
                    np.repeat(node_idx, n_to_check),
                    partner_idx[
                        ranges(sizes_to_offsets(counts)[:-1] + n_checked, n_to_check)
                    ],
                )
            )
            pairs = pairs[:, np.not_equal(*roots[component_idx[pairs]])]
            is_match = likeness.confirm_each(
                *([prepared[idx] for idx in side] for side in pairs.tolist())
            )
            for left, right in zip(*component_idx[pairs[:, is_match]].tolist()):
                pair_roots = _find_root(parents, left), _find_root(parents, right)
                parents[max(pair_roots)] = min(pair_roots)
            if is_match.any():
                roots = np.array(
                    [_find_root(parents, idx) for idx in range(len(components))]
                )
        root_ids = components[roots]
        is_merged = root_ids != components
        yield pa.record_batch(
            {"node": components[is_merged], "component": root_ids[is_merged]}
        )


def _find_root(parents: list[int], idx: int) -> int:
    while parents[idx] != idx:
        parents[idx] = parents[parents[idx]]
        idx = parents[idx]
    return idx
