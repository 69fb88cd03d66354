"""Detect near-duplicate documents with MinHash (Broder, 1997).

Each document is represented by its set of word shingles. Its signature holds the minima of many universal hash
functions over that set. Documents that match in a whole band of minima become candidates. Candidates are filtered by
signature, verified on their full sets, and merged into components by alternating large-star and small-star steps.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, xxhash64

from tillhouse.llm.batches import (
    Batches,
    map_batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    rows_as_binary,
    iter_text_slices,
)
from tillhouse.llm.linking import TILE_NODES, cluster_similar_nodes
from tillhouse.llm.words import hashes, mixed, split_words
from tillhouse.operators.joins import maybe_sharing_keys
from tillhouse.operators.ranking import keep_first
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.scratch import materialize_as_table

SIGNATURE_SLACK = 5.5
SHINGLES_PER_PASS = 32_768


class MinHash:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words forms one shingle. Shingles are compared by 64-bit hash. A pair with similarity ``s`` is
    missed with probability ``(1 - s ** rows) ** bands``: by default 5 in a million at 0.8, and under one in ten
    trillion at 0.9.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        bands: int = 40,
        rows: int = 6,
    ):
        if min(shingle_words, bands, rows) < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )
        self.shingle_words = shingle_words
        self.bands = bands
        self.band_bytes = rows
        self.threshold = Fraction(str(threshold)).as_integer_ratio()
        n_hashes = bands * rows
        self._multipliers = mixed(
            np.arange(1, n_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        self._least_agreeing = n_hashes * threshold - SIGNATURE_SLACK * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )

    def prepare(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return each text's shingle set as a sorted array of hashes."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
        padded[
            np.arange(len(words.codes))
            + padding * offsets_to_segment_ids(words.offsets)
        ] = hashes(words.vocabulary)[words.codes]
        rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            rolling_hashes = mixed(
                rolling_hashes + padded[shift : shift + len(rolling_hashes)]
            )
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        shingles = rolling_hashes[
            ranges(words.offsets[:-1] + padding * np.arange(len(texts)), shingle_counts)
        ]
        return [
            _sorted_unique(shingles[start:end])
            for start, end in pairwise(sizes_to_offsets(shingle_counts))
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute b-bit MinHash signatures, with one byte per multiply-shift hash function (Li and König, 2010)."""
        shingles = np.concatenate(shingle_sets)
        set_idx = np.repeat(
            np.arange(len(shingle_sets)), [len(s) for s in shingle_sets]
        )
        minima = np.full(
            (len(shingle_sets), len(self._multipliers)),
            np.iinfo(np.uint64).max,
            np.uint64,
        )
        for start in range(0, len(shingles), SHINGLES_PER_PASS):
            chunk = shingles[start : start + SHINGLES_PER_PASS]
            chunk_set_idx, starts = np.unique(
                set_idx[start : start + SHINGLES_PER_PASS], return_index=True
            )
            chunk_minima = [
                np.minimum.reduceat(chunk * multiplier, starts)
                for multiplier in self._multipliers
            ]
            minima[chunk_set_idx] = np.minimum(
                minima[chunk_set_idx], np.transpose(chunk_minima)
            )
        return mixed(minima >> 24).astype(np.uint8)

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether signature agreement is at most ``SIGNATURE_SLACK`` standard deviations below the threshold."""
        return (left == right).sum(axis=1, dtype=np.int32) >= self._least_agreeing

    def confirm(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        combined = np.concatenate((left, right))
        combined.sort(kind="stable")
        intersection_size = int(np.count_nonzero(combined[1:] == combined[:-1]))
        numerator, denominator = self.threshold
        return (
            intersection_size * denominator
            >= (len(combined) - intersection_size) * numerator
        )

    def confirm_each(
        self, lefts: Sequence[np.ndarray], rights: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Run the ``confirm`` check on a batch of pairs."""
        return np.fromiter(map(self.confirm, lefts, rights), bool, len(lefts))


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return one row per integer id with ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept``.

    Documents with identical shingle sets are deduplicated before the search, so exact duplicates need no comparisons.
    Texts are never truncated. A null, empty or blank text has no shingles and matches nothing. Rows with a null id
    are dropped. Rows that share an id are treated as one document, using the text with the lowest hash. Other columns
    are ignored, and empty input produces empty output.
    """
    minhash = minhash or MinHash()
    groups = _groups(documents, minhash, id_column, text_column, tile_nodes)
    return groups.select(
        col("node").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``near_duplicate_groups`` marks as ``kept``.

    Rows with a null id cannot be deduplicated and are all retained.
    """
    retained_keys = (
        _groups(documents, minhash or MinHash(), id_column, text_column, TILE_NODES)
        .filter("kept")
        .select("origin")
    )
    id_is_null = col(id_column).isNull()
    rows = documents.filter(~id_is_null).select(
        struct("*").alias("row"), _build_origin_key(id_column, text_column)
    )
    rows = keep_first(rows, ["origin"], ["origin"]).join(
        retained_keys, "origin", "left_semi"
    )
    return rows.select("row.*").union(documents.filter(id_is_null))


def _groups(
    documents: DataFrame,
    minhash: MinHash,
    id_column: str,
    text_column: str,
    tile_nodes: int,
) -> DataFrame:
    valid_docs = documents.filter(col(id_column).isNotNull())
    texts = valid_docs.select(
        _build_origin_key(id_column, text_column),
        col(text_column).cast("string").alias("text"),
    )
    schema = "origin struct<id: long, text_hash: long>, n_shingles long, set_hash binary, sketch binary"
    signatures = map_batches(
        texts, partial(_compute_signatures, minhash), schema
    ).withColumn("node", col("origin.id"))
    signatures = materialize_as_table(
        keep_first(signatures, ["node"], ["origin.text_hash"])
    )
    distinct_docs = materialize_as_table(
        keep_first(signatures.filter("n_shingles > 0"), ["set_hash"], ["node"])
    )

    lookup_texts = partial(maybe_sharing_keys, texts, keys=["origin"])
    components = cluster_similar_nodes(
        distinct_docs,
        lookup_texts,
        minhash,
        tile_nodes,
        partial(_find_isolated_nodes, minhash),
    )
    joined = signatures.drop("sketch").join(components, "node", "left")
    clustered = with_group_aggregates(
        joined, ["set_hash"], lowest=F.min(coalesce("component", "node"))
    )
    component = when(col("n_shingles") > 0, col("lowest")).otherwise(col("node"))
    return clustered.withColumns(
        {"component_id": component, "kept": component == col("node")}
    )


def _find_isolated_nodes(minhash: MinHash, crowd: DataFrame) -> DataFrame:
    """Return the nodes with too many unshared shingles to meet the threshold with any other text in ``crowd``.

    Documents that only share a long passage collide in the same buckets, and this prunes them in linear time.
    """
    shingles = map_batches(
        crowd, partial(_explode_shingles, minhash), "node long, size long, shingle long"
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        count("*").alias("n"), *(F.min(x).alias(x) for x in ("node", "size"))
    )
    unshared_counts = doc_freqs.filter("n = 1").groupBy("node", "size").count()
    numerator, denominator = minhash.threshold
    return unshared_counts.filter(
        (col("size") - col("count")) * denominator < col("size") * numerator
    ).select("node")


def _explode_shingles(minhash: MinHash, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            shingle_sets = minhash.prepare(texts)
            sizes = [len(s) for s in shingle_sets]
            repeated = (
                np.repeat(column, sizes)
                for column in (batch["node"][rows].to_numpy(), sizes)
            )
            yield pa.record_batch(
                [*repeated, np.concatenate(shingle_sets).view(np.int64)],
                ["node", "size", "shingle"],
            )


def _build_origin_key(id_column: str, text_column: str) -> Column:
    text_hash = xxhash64(col(text_column).cast("string"))
    return struct(
        col(id_column).cast("long").alias("id"), text_hash.alias("text_hash")
    ).alias("origin")


def _compute_signatures(minhash: MinHash, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            shingle_sets = minhash.prepare(texts)
            yield pa.record_batch(
                {
                    "origin": batch["origin"][rows],
                    "n_shingles": pa.array([len(s) for s in shingle_sets], pa.int64()),
                    "set_hash": pa.array(
                        [xxhash.xxh3_128_digest(s) for s in shingle_sets], pa.binary()
                    ),
                    "sketch": rows_as_binary(minhash.signatures(shingle_sets)),
                }
            )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
