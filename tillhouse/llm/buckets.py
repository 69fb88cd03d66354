"""Find LSH bucket collisions between banded sketches.

Nearly every bucket has a single member, so counting bucket sizes dominates the cost. Tasks pre-aggregate map-side,
which reduces a hot bucket to one entry per pass, and shuffle the counts as packed arrays instead of individual rows.
Each entry stores its minimum node; the other nodes (followers) are shuffled separately and then joined to the totals.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64, zeroifnull

from tillhouse.llm.batches import (
    Batches,
    binary_as_rows,
    buffers,
    from_buffers,
    coalesce_batches,
    group_offsets,
    map_batches,
    sizes_to_offsets,
    ranges,
    rows_as_binary,
    rebatch_by_group,
)
from tillhouse.llm.words import to_python_list, mixed
from tillhouse.operators.joins import maybe_sharing_keys
from tillhouse.operators.skew import HOT_GROUP_ROWS, salted_join
from tillhouse.scratch import materialize_with_metric

NODES_PER_PASS = 1 << 17
BUCKETS_PER_SHARD = 1 << 19


class _Tally(NamedTuple):
    """Bucket counts for one band, as parallel arrays of band bytes, minimum node and member count."""

    value: np.ndarray
    pivot: np.ndarray
    size: np.ndarray

    def take(self, indices: np.ndarray) -> "_Tally":
        return _Tally(*(array.take(indices) for array in self))


def find_bucket_collisions(
    nodes: DataFrame,
    bands: int,
    band_bytes: int,
    *,
    buckets_per_share: int = BUCKETS_PER_SHARD,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Return a row per colliding ``node`` and ``band``, with the ``bucket``'s ``size`` and minimum node (``pivot``).

    ``nodes`` holds a unique long ``node`` and a ``sketch`` of ``bands * band_bytes`` bytes, and should be materialized.
    Each band is hash-partitioned into shards of about ``buckets_per_share`` buckets; a task aggregates one at a time.
    """
    num_shards = max(1, math.ceil(nodes.count() / buckets_per_share))
    packed_schema = (
        "band int, share long, base long, value binary, pivot binary, size binary"
    )
    partial_counts = map_batches(
        nodes.select("node", "sketch"),
        partial(_count_partial_buckets, bands, num_shards),
        packed_schema,
    )
    partial_counts = partial_counts.repartition("band", "share").sortWithinPartitions(
        "band", "share"
    )
    member_schema = "node long, band int, value binary, pivot long, count long"
    members = map_batches(
        partial_counts, partial(_merge_bucket_counts, band_bytes), member_schema
    )
    members = members.select(
        xxhash64("band", "value").alias("bucket"), "node", "band", "count", "pivot"
    )
    members, max_bucket_size = materialize_with_metric(
        members, zeroifnull(F.max("count"))
    )

    followers = members.filter("count = 0").select("bucket", "node", "band")
    totals = members.filter("count > 0 AND node = pivot").select(
        "bucket", "count", "pivot"
    )
    totals = maybe_sharing_keys(totals, followers, ["bucket"])
    if max_bucket_size < hot_rows:
        followers = followers.join(totals, "bucket")
    else:
        followers = salted_join(
            followers, totals, ["bucket"], hot_rows=hot_rows, sizes=totals
        )
    return (
        members.filter("count > 0")
        .unionByName(followers)
        .withColumnRenamed("count", "size")
    )


def _count_partial_buckets(
    bands: int, shares: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each pass's partial counts by shard. Followers get size 0 and a negative shard ID specific to the pass."""
    for batch in coalesce_batches(batches, NODES_PER_PASS):
        nodes = batch["node"].to_numpy()
        values = binary_as_rows(batch["sketch"]).reshape(len(batch), bands, -1)
        for band, value in enumerate(values.view(f"V{values.shape[2]}")[:, :, 0].T):
            hashes, members = _sort_by_hash(
                _Tally(value.copy(), nodes, np.zeros_like(nodes))
            )
            starts, sizes = _find_runs(hashes)
            entries = _Tally(
                members.value.take(starts),
                np.minimum.reduceat(members.pivot, starts),
                sizes,
            )
            yield _pack_bucket_counts(
                band,
                ((hashes[starts] >> 32) * np.uint64(shares) >> 32).view(np.int64),
                entries,
            )
            if len(
                followers := np.flatnonzero(
                    members.pivot != np.repeat(entries.pivot, sizes)
                )
            ):
                yield _pack_bucket_counts(
                    band,
                    np.full(len(followers), min(nodes[0], ~nodes[0])),
                    members.take(followers),
                )


def _pack_bucket_counts(
    band: int, shard_ids: np.ndarray, entries: _Tally
) -> pa.RecordBatch:
    """Pack one row per shard. Pivots are offsets from ``base``; pivots and sizes use the smallest dtype that fits."""
    starts, _ = _find_runs(shard_ids)
    offsets = np.append(starts, len(shard_ids))
    base = entries.pivot.min()
    unsigned = (array.view(np.uint64) for array in (entries.pivot - base, entries.size))
    downcast = entries.value, *(
        array.astype(np.min_scalar_type(array.max())) for array in unsigned
    )
    packed = (
        from_buffers(array.tobytes(), offsets * array.itemsize, pa.binary())
        for array in downcast
    )
    keys = (
        np.full(len(starts), band, np.int32),
        shard_ids[starts],
        np.full(len(starts), base),
    )
    return pa.record_batch([*keys, *packed], ["band", "share", "base", *_Tally._fields])


def _unpack_bucket_counts(batch: pa.RecordBatch, band_bytes: int) -> _Tally:
    value, offsets = buffers(batch["value"].cast(pa.binary()))
    counts = (np.diff(offsets) // band_bytes).tolist()

    def unpack_int64(name: str) -> np.ndarray:
        parts = [
            np.frombuffer(data, f"u{len(data) // count}")
            for data, count in zip(to_python_list(batch[name]), counts)
        ]
        return np.concatenate(parts, dtype=np.uint64).view(np.int64)

    bases = np.repeat(batch["base"].to_numpy(), counts)
    return _Tally(
        value.view(f"V{band_bytes}"),
        unpack_int64("pivot") + bases,
        unpack_int64("size"),
    )


def _merge_bucket_counts(band_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each entry's node and bucket totals, skipping singleton buckets. Followers pass through with count 0."""
    for batch in rebatch_by_group(batches, ["band", "share"]):
        for start, end in pairwise(group_offsets(batch, ["band", "share"])):
            entries = _filter_collision_candidates(
                _unpack_bucket_counts(batch[start:end], band_bytes)
            )
            if not len(entries.value):
                continue
            hashes, entries = _sort_by_hash(entries)
            starts, sizes = _find_runs(hashes)
            has_collision = (sizes > 1) | (entries.size[starts] != 1)
            entries = entries.take(ranges(starts[has_collision], sizes[has_collision]))
            sizes = sizes[has_collision]
            starts = sizes_to_offsets(sizes)[:-1]
            yield pa.record_batch(
                {
                    "node": entries.pivot,
                    "band": pa.repeat(batch["band"][start], len(entries.pivot)),
                    "value": rows_as_binary(entries.value[:, None]),
                    "pivot": np.repeat(
                        np.minimum.reduceat(entries.pivot, starts), sizes
                    ),
                    "count": np.repeat(np.add.reduceat(entries.size, starts), sizes),
                }
            )


def _filter_collision_candidates(entries: _Tally) -> _Tally:
    """Keep all entries of multi-member buckets, allowing a few false positives."""
    high_bits, order = _sort_by_high_bits(_hash_values(entries.value))
    collisions = np.flatnonzero(high_bits[1:] == high_bits[:-1])
    is_candidate = entries.size != 1
    is_candidate[order[collisions]] = is_candidate[order[collisions + 1]] = True
    return entries.take(np.flatnonzero(is_candidate))


def _sort_by_hash(entries: _Tally) -> tuple[np.ndarray, _Tally]:
    """Return the value hashes in ascending order and the entries in the same order."""
    hashes = _hash_values(entries.value)
    _, order = _sort_by_high_bits(hashes)
    order = order[np.argsort(hashes[order], kind="stable")]
    return hashes[order], entries.take(order)


def _sort_by_high_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the high bits of the hashes in ascending order, along with their original indices."""
    # Sorting with the indices packed into the low bits is much faster, and leaves little work for the exact sort.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    high_bits = hashes & ~index_mask
    indices = np.arange(len(hashes), dtype=np.uint64)
    high_bits |= indices
    high_bits.sort()
    high_bits ^= np.bitwise_and(high_bits, index_mask, out=indices)
    return high_bits, indices.view(np.int64)


def _hash_values(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each value. Values of up to eight bytes never collide."""
    words = np.zeros((len(values), math.ceil(values.itemsize / 8)), np.uint64)
    words.view(np.uint8)[:, : values.itemsize].view(values.dtype)[:, 0] = values
    hashes = np.zeros(len(values), np.uint64)
    for word in words.T:
        hashes = mixed(hashes ^ word)
    return hashes


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    offsets = np.flatnonzero(
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1], [True]))
    )
    return offsets[:-1], np.diff(offsets)
