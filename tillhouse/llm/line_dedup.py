"""Remove exact and near-duplicate lines from a corpus.

Lines are normalised and exact duplicates are collapsed. Each distinct line gets a SimHash (Charikar, 2002) split into
blocks. Each block depends on only a small sample of the line's words, so an edit leaves whole blocks unchanged. Lines
that share a block are verified by edit similarity, and the first occurrence in each connected component is kept.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    buffers,
    map_batches,
    sizes_to_offsets,
    ranges,
    rows_as_binary,
    iter_text_slices,
)
from tillhouse.llm.edit_distance import batch_within_edit_distance, within_edit_distance
from tillhouse.llm.linking import TILE_NODES, cluster_similar_nodes
from tillhouse.llm.words import (
    to_python_list,
    normalize_texts,
    mixed,
    split_to_word_lists,
)
from tillhouse.operators.joins import flag_shared_keys, maybe_sharing_keys
from tillhouse.operators.ranking import keep_first
from tillhouse.scratch import materialize_as_table

SAMPLES_PER_BLOCK = 5
# Lines with fewer word bytes than this use trigram features. The values are the cutoffs for the first and last block.
SHORT_LINE_BYTES = (16, 48)
# Unrelated lines differ in half of their bits; lines sharing under a third of their words differ in this fraction.
MAX_HAMMING_RATIO = 0.4

_FULL_WEIGHT_BYTES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 19
# The first limit bounds the memory of the weighted hash lookup table; the second keeps each step within the CPU cache.
_MAX_BUFFERED_DRAWS = 1 << 23
_DRAWS_PER_STEP = 1 << 16
_LONG_LINE_FEATURES = 48
_FEATURES_PER_GROUP = 4


class HashedWords(NamedTuple):
    """Word hashes and byte lengths for a batch of lines, with per-line offsets. Every line has at least one word.

    ``starts`` holds the position of each word in ``data``, where it has a space on either side.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray


class SimHash:
    """Match lines whose hashes share a block and whose edit similarity is at least ``threshold``.

    A normalised line consists of its lower-case alphanumeric words joined by single spaces. Edit similarity is one
    minus the Levenshtein distance divided by the longer length. Each 32-bit block is the bitwise majority of five
    weighted MinHash samples of the line's words. Sampling uses the same seeds for all lines and favours long words.
    Lines with a length-weighted word overlap of ``s`` therefore match in a block with probability about ``s ** 5``,
    regardless of their length. Replacing 15% of a line leaves ``s`` near 0.74, where 32 blocks miss about one pair in
    3,000. Short lines sample trigrams instead, since a single word would carry too much weight. A lower threshold, or
    typos in most words of a long line, requires more ``blocks``, each of which adds one shuffled key per line.
    """

    band_bytes = 4

    def __init__(self, threshold: float = 0.85, blocks: int = 32):
        if blocks < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "There must be a block, and the threshold must be above 0 and at most 1"
            )
        self.bands = blocks
        self._edits_allowed = (1 - Fraction(str(threshold))).as_integer_ratio()

    def sketches(self, words: HashedWords) -> np.ndarray:
        """Return the SimHash of each line as a row of bytes.

        Each block switches from trigrams to words at a different line length, so lines of similar length use the same
        feature type in most blocks.
        """
        line_bytes = np.add.reduceat(words.lengths, words.offsets[:-1])
        is_short = line_bytes < SHORT_LINE_BYTES[1]
        word_features = _WeightedFeatures(
            words.hashes, np.minimum(words.lengths, _FULL_WEIGHT_BYTES), words.offsets
        )
        trigram_features = _WeightedFeatures(
            _hash_trigrams(words, is_short), 1, sizes_to_offsets(line_bytes[is_short])
        )
        seeds = (
            mixed(
                np.arange(1, self.bands * SAMPLES_PER_BLOCK + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        seeds = seeds.reshape(self.bands, SAMPLES_PER_BLOCK)

        blocks = word_features.blocks(seeds)
        use_trigrams = line_bytes[is_short, None] < np.geomspace(
            *SHORT_LINE_BYTES, self.bands
        )
        blocks[is_short] = np.where(
            use_trigrams, trigram_features.blocks(seeds), blocks[is_short]
        )
        return blocks.view(np.uint8)

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's Hamming distance is small enough to rule out a chance block collision."""
        hamming_distance = np.bitwise_count((left ^ right).view(np.uint32)).sum(axis=1)
        return hamming_distance <= MAX_HAMMING_RATIO * 8 * left.shape[1]

    def prepare(self, texts: pa.StringArray) -> list[str]:
        """Normalise each line."""
        return to_python_list(
            pc.fill_null(
                pc.binary_join(split_to_word_lists(normalize_texts(texts)), " "), ""
            )
        )

    def confirm(self, left: str, right: str) -> bool:
        """Return whether two normalised lines meet the edit similarity threshold."""
        return within_edit_distance(left, right, self._limit(left, right))

    def confirm_each(self, lefts: Sequence[str], rights: Sequence[str]) -> np.ndarray:
        """Run the ``confirm`` check on a batch of pairs."""
        return batch_within_edit_distance(
            lefts, rights, list(map(self._limit, lefts, rights))
        )

    def _limit(self, left: str, right: str) -> int:
        numerator, denominator = self._edits_allowed
        return max(len(left), len(right)) * numerator // denominator


class _WeightedFeatures:
    """Hashed, weighted features for a batch of lines, delimited by per-line offsets.

    Short lines read their weighted hashes from a lookup table of distinct features. Lines of similar length form a
    matrix, padded by repeating each line's last feature, so their minima can be computed together. For long lines the
    lookup table would exceed the CPU cache, so they use ``_FeatureGroups`` instead.
    """

    def __init__(
        self, hashes: np.ndarray, weights: np.ndarray | int, offsets: np.ndarray
    ):
        packed_features = np.int64(weights) << 32 | hashes.astype(np.uint32) | 1
        self._sizes = np.diff(offsets)
        self._long = self._sizes >= _LONG_LINE_FEATURES
        in_long_line = np.repeat(self._long, self._sizes)
        short_lines = np.flatnonzero(~self._long)
        self._heats = (
            _FeatureGroups(packed_features[in_long_line], self._sizes[self._long])
            if self._long.any()
            else None
        )
        encoded = pa.array(packed_features[~in_long_line]).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        self._distinct = distinct.astype(np.uint32), np.float32(1 / (distinct >> 32))
        codes = encoded.indices.to_numpy().astype(np.intp)
        sizes = self._sizes[short_lines]
        self._matrices = []
        size_bins = (2 * np.log2(sizes)).astype(int)
        starts = sizes_to_offsets(sizes)
        for lines in (
            np.flatnonzero(size_bins == size_bin) for size_bin in np.unique(size_bins)
        ):
            positions = np.minimum(
                np.arange(sizes[lines].max())[:, None], sizes[lines] - 1
            )
            self._matrices.append(
                (short_lines[lines], codes[starts[lines] + positions])
            )

    def blocks(self, seeds: np.ndarray) -> np.ndarray:
        """Return a 32-bit block per line and row of seeds: the bitwise majority of the samples those seeds select."""
        step = _MAX_BUFFERED_DRAWS // max(
            1, self._sizes[~self._long].sum() * seeds.shape[1]
        )
        return np.concatenate(
            [
                self._majorities(seeds[chunk].T)
                for chunk in _chunk_slices(len(seeds), step)
            ],
            axis=1,
        )

    def _majorities(self, seeds: np.ndarray) -> np.ndarray:
        """Compute ``blocks`` for a seed matrix with one row per sample and one column per block."""
        min_hashes = self._lowest_lots(seeds.ravel()).reshape(-1, *seeds.shape)
        # Row n holds the bits that are set in more than n of the samples seen so far.
        count_masks = np.zeros(
            (len(seeds) // 2 + 1, len(min_hashes), seeds.shape[1]), np.uint32
        )
        for sample_idx, sample_seeds in enumerate(seeds):
            sample_bits = mixed(
                min_hashes[:, sample_idx].astype(np.uint64) << 32 | sample_seeds
            ).astype(np.uint32)
            count_masks[1:] |= count_masks[:-1] & sample_bits
            count_masks[0] |= sample_bits
        return count_masks[-1]

    def _lowest_lots(self, seeds: np.ndarray) -> np.ndarray:
        """Return the bit pattern of each line's minimum weighted hash per seed, which identifies the sampled feature."""
        step, (features, scales) = _DRAWS_PER_STEP // len(seeds), self._distinct
        weighted_hashes = np.empty((len(features), len(seeds)), np.uint32)
        for chunk in _chunk_slices(len(weighted_hashes), step):
            weighted_hashes[chunk] = _scale_draws(
                features[chunk, None] * seeds, scales[chunk, None]
            )
        min_hashes = np.empty((len(self._sizes), len(seeds)), np.uint32)
        for lines, codes in self._matrices:
            for chunk in _chunk_slices(len(lines), 2 * step // len(codes)):
                min_hashes[lines[chunk]] = weighted_hashes.take(
                    codes[:, chunk], axis=0
                ).min(axis=0)
        if self._heats:
            min_hashes[self._long] = self._heats.lowest_lots(seeds).T
        return min_hashes


class _FeatureGroups:
    """Distinct features for a batch of lines, grouped into columns that share a line and a weight.

    Only a column's smallest hash can be the line's minimum, so the others do not need to be scaled.
    """

    def __init__(self, packed_features: np.ndarray, sizes: np.ndarray):
        keys = np.sort(np.repeat(np.arange(len(sizes)) << 40, sizes) | packed_features)
        keys = keys[_run_starts(keys)]
        starts = _run_starts(keys >> 32)
        ends = np.append(starts[1:], len(keys))
        n_groups = -((starts - ends) // _FEATURES_PER_GROUP)
        group_starts = np.repeat(starts, n_groups) + _FEATURES_PER_GROUP * ranges(
            np.zeros_like(n_groups), n_groups
        )
        indices = np.minimum(
            group_starts + np.arange(_FEATURES_PER_GROUP)[:, None],
            np.repeat(ends - 1, n_groups),
        )
        self._features = keys.astype(np.uint32)[indices]
        self._scales = np.float32(1 / (keys[group_starts] >> 32 & 255))
        self._line_starts = _run_starts(keys[group_starts] >> 40)

    def lowest_lots(self, seeds: np.ndarray) -> np.ndarray:
        """Return the bit patterns of the minimum weighted hashes, with one row per seed and one column per line."""
        buffer = np.empty_like(self._features)
        min_hashes = np.empty((len(seeds), len(self._line_starts)), np.uint32)
        for seed, row in zip(seeds, min_hashes):
            group_minima = np.minimum.reduce(
                np.multiply(self._features, seed, out=buffer)
            )
            np.minimum.reduceat(
                _scale_draws(group_minima, self._scales), self._line_starts, out=row
            )
        return min_hashes


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


def _scale_draws(hashes: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Scale the hashes and return their order-preserving float32 bit patterns. Modifies ``hashes`` in place."""
    hashes >>= 1
    scaled = hashes.view(np.int32).astype(np.float32)
    scaled *= scales
    return scaled.view(np.uint32)


def _chunk_slices(size: int, step: int) -> list[slice]:
    """Split ``size`` elements into consecutive slices of length ``step``, treating a step of 0 as 1."""
    step = max(1, step)
    return [slice(start, start + step) for start in range(0, size, step)]


def hash_words(lines: pa.StringArray) -> tuple[np.ndarray, HashedWords]:
    """Return the indices of lines with words after normalisation, and those words hashed eight bytes at a time."""
    data, offsets = buffers(
        pc.binary_join_element_wise("", normalize_texts(lines), " ")
    )
    data = np.concatenate((data, np.full(8, ord(" "), np.uint8)))
    in_word = data != ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def read_chunks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (
            8 * np.maximum(positions + 8 - limits, 0)
        ).view(np.uint64)

    sums = read_chunks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    chunk_idx = ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    extra_chunks = read_chunks(starts[word_idx] + 8 * chunk_idx, ends[word_idx])
    np.add.at(
        sums,
        word_idx,
        mixed(extra_chunks + chunk_idx.view(np.uint64) * _HASH_MULTIPLIER),
    )
    word_offsets = np.searchsorted(starts, offsets)
    nonempty = np.flatnonzero(np.diff(word_offsets))
    return nonempty, HashedWords(
        mixed(sums),
        ends - starts,
        np.append(word_offsets[nonempty], len(starts)),
        data,
        starts,
    )


def dedup_lines(
    documents: DataFrame,
    simhash: SimHash | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str = "removed_lines",
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return every row with duplicate lines removed and their zero-based line numbers in ``removed_column``.

    Lines are delimited by line feeds and may be of any length. Each duplicate group keeps the earliest line of the
    lowest id, unmodified. Null ids sort first, and different texts with the same id are ordered by hash. Lines without
    a letter or digit are always kept, so null and empty texts are unchanged. Rows with the same id and text are
    treated as one document and get the same result. Other columns pass through, except that an existing
    ``removed_column`` is overwritten. Empty input produces empty output.
    """
    text = col(text_column).cast("string")
    document_key = struct(
        col(id_column).alias("id"), xxhash64(text).alias("text_hash")
    ).alias("document")
    duplicates = _repeats(
        documents.select(document_key, text.alias("text")),
        simhash or SimHash(),
        tile_nodes,
    )
    removals = duplicates.groupBy("origin.document").agg(
        sort_array(collect_set("origin.line")).alias("cuts")
    )

    joined = documents.select(struct("*").alias("row"), document_key).join(
        removals.hint("shuffle_hash"), "document", "left"
    )
    text = col("row")[text_column].cast("string")
    row = col("row").withField(
        text_column,
        when(col("cuts").isNull(), text).otherwise(_remove_lines(text, col("cuts"))),
    )
    row = row.withField(removed_column, coalesce("cuts", array().cast("array<int>")))
    return joined.select(row.alias("row")).select("row.*")


def _repeats(texts: DataFrame, simhash: SimHash, tile_nodes: int) -> DataFrame:
    """Return the ``origin`` of every line that is not the first occurrence in its duplicate group."""
    origin_type = f"struct<document: {texts.schema['document'].dataType.simpleString()}, line: int>"
    schema = f"origin {origin_type}, line_hash long, sketch binary"
    occurrences = map_batches(texts, partial(_sketch_lines, simhash), schema)
    occurrences = materialize_as_table(
        occurrences.withColumn("node", monotonically_increasing_id())
    )
    # Sketches are large, so only shuffle and rematerialize those of lines that may have an exact duplicate.
    duplicate_hashes = materialize_as_table(
        occurrences.groupBy("line_hash").count().filter("count > 1")
    )
    candidates = maybe_sharing_keys(occurrences, duplicate_hashes, ["line_hash"])
    exact_groups = candidates.groupBy("line_hash", "sketch")
    distinct_lines = materialize_as_table(
        exact_groups.agg(F.min("origin").alias("origin"), F.min("node").alias("node"))
    )
    exact_duplicates = candidates.join(distinct_lines, "origin", "left_anti")
    singletons = (
        flag_shared_keys(occurrences, duplicate_hashes, ["line_hash"], "copied")
        .filter("NOT copied")
        .drop("copied")
    )
    distinct_lines = distinct_lines.unionByName(singletons)

    edges = cluster_similar_nodes(
        distinct_lines, partial(_lookup_lines, texts), simhash, tile_nodes
    )
    components = edges.select(
        explode(array("node", "component")).alias("node"), "component"
    ).distinct()
    members = maybe_sharing_keys(distinct_lines, components, ["node"]).join(
        components, "node"
    )
    members = materialize_as_table(members.select("origin", "component"))
    near_duplicates = members.join(
        keep_first(members, ["component"], ["origin"]), "origin", "left_anti"
    )
    return materialize_as_table(
        exact_duplicates.select("origin").union(near_duplicates.select("origin"))
    )


def _lookup_lines(texts: DataFrame, origins: DataFrame) -> DataFrame:
    texts = maybe_sharing_keys(
        texts.select("*", "document.id"), origins.select("origin.document.id"), ["id"]
    )
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line", "text")
    )
    return maybe_sharing_keys(
        lines.select(struct("document", "line").alias("origin"), "text"),
        origins,
        ["origin"],
    )


def _sketch_lines(simhash: SimHash, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            lines = pc.split_pattern(texts, "\n")
            offsets = lines.offsets.to_numpy()
            doc_idx = lines.value_parent_indices().to_numpy()
            fields = [
                batch["document"][rows].take(doc_idx),
                pa.array(np.arange(len(doc_idx)) - offsets[doc_idx], pa.int32()),
            ]
            origins = pa.StructArray.from_arrays(fields, ["document", "line"])
            for line_slice, chunk in iter_text_slices(lines.flatten(), _SLICE_BYTES):
                nonempty, words = hash_words(chunk)
                if len(nonempty):
                    hashed = _hash_lines(words), rows_as_binary(simhash.sketches(words))
                    yield pa.record_batch(
                        [origins[line_slice].take(nonempty), *hashed],
                        ["origin", "line_hash", "sketch"],
                    )


def _hash_trigrams(words: HashedWords, line_mask: np.ndarray) -> np.ndarray:
    """Hash the byte trigram centred on each word byte of the lines selected by ``line_mask``."""
    word_mask = np.repeat(line_mask, np.diff(words.offsets))
    positions = ranges(words.starts[word_mask], words.lengths[word_mask])
    before, current, after = (
        words.data[positions + shift].astype(np.uint64) for shift in (-1, 0, 1)
    )
    return mixed(before << 16 | current << 8 | after)


def _hash_lines(words: HashedWords) -> np.ndarray:
    """Hash each line's words in order. Lines with the same hash and sketch are treated as exact duplicates."""
    positions = ranges(np.zeros_like(words.offsets[1:]), np.diff(words.offsets)).view(
        np.uint64
    )
    return np.add.reduceat(
        mixed(words.hashes + positions * _HASH_MULTIPLIER), words.offsets[:-1]
    ).view(np.int64)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text. The outer ``transform`` ensures that the text is split only once."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return concat_ws("\n", transform(remaining_indices, lambda idx: lines[idx]))

    return transform(array(split(text, "\n")), join_remaining_lines)[0]
