"""Check whether two strings are within a given Levenshtein distance (insertions, deletions and substitutions)."""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import iter_bounded_slices

_TRIGRAM_FILTER_MIN_CHARS = 64
_BOUND_CHECK_MIN_EDITS = 256
_COLUMNS_PER_STEP = 16
_UNBATCHED_MIN_CHARS = 1 << 11
_CHARS_PER_BATCH = 1 << 17


def batch_within_edit_distance(
    lefts: Sequence[str], rights: Sequence[str], limits: Sequence[int]
) -> np.ndarray:
    """Evaluate ``within_edit_distance`` for many pairs, batched by length. Long pairs are checked individually."""
    pairs, limits = np.array([lefts, rights], object), np.array(limits, np.int64)
    lengths = np.array([list(map(len, texts)) for texts in pairs], np.int64)
    pairs = np.where(lengths[0] < lengths[1], pairs[::-1], pairs)
    min_lengths, max_lengths = np.sort(lengths, axis=0)
    within_limit = max_lengths - min_lengths <= limits
    is_long = max_lengths >= _UNBATCHED_MIN_CHARS
    for i in np.flatnonzero(within_limit & is_long):
        within_limit[i] = within_edit_distance(*pairs[:, i], int(limits[i]))
    batchable = np.flatnonzero(within_limit & ~is_long & (max_lengths > limits))
    length_buckets = (4 * np.log2(max_lengths[batchable])).astype(int)
    for group in (
        batchable[length_buckets == bucket] for bucket in np.unique(length_buckets)
    ):
        for indices in (
            group[chunk]
            for chunk in iter_bounded_slices(max_lengths[group], _CHARS_PER_BATCH)
        ):
            within_limit[indices] = (
                _banded_distances(*pairs[:, indices], limits[indices])
                <= limits[indices]
            )
    return within_limit


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``. Cheap bounds short-circuit most pairs."""
    if abs(len(left) - len(right)) > limit:
        return False
    if _distance_upper_bound(left, right, limit) <= limit:
        return True
    if (
        min(len(left), len(right)) >= _TRIGRAM_FILTER_MIN_CHARS
        and _count_unmatched_trigrams(left, right, limit) > 3 * limit
    ):
        return False
    prefix_len = len(commonprefix((left, right)))
    left = left[prefix_len:][::-1]
    right = right[prefix_len:][::-1]
    suffix_len = len(commonprefix((left, right)))
    left = left[suffix_len:]
    right = right[suffix_len:]
    if (
        limit >= _BOUND_CHECK_MIN_EDITS
        and _distance_lower_bound(left, right, 2 * limit) > limit
    ):
        return False
    return (
        max(len(left), len(right)) <= limit or levenshtein(left, right, limit) <= limit
    )


def levenshtein(left: str, right: str, limit: int | None = None) -> int:
    """Return the edit distance, or an arbitrary value above ``limit`` if the distance exceeds it.

    Each column of the DP matrix is stored as bit vectors (Myers, 1999): ``vp`` and ``vn`` mark positive and negative
    vertical deltas, ``hp`` positive horizontal deltas, and ``d0`` zero diagonal deltas.

    Rows are added once a path within the limit can reach them. The loop exits as soon as the diagonal through the last
    cell exceeds the limit, which happens early for dissimilar strings.
    """
    length_diff = len(left) - len(right)
    limit = max(len(left), len(right)) if limit is None else limit
    char_masks: dict[str, int] = {}
    distance = abs(length_diff)
    num_rows = 0
    row_mask = 0
    vp = 0
    vn = 0
    for start in range(0, len(right), _COLUMNS_PER_STEP):
        if distance > limit:
            break
        end = min(start + _COLUMNS_PER_STEP, len(right))
        for character in left[num_rows : end + (limit + length_diff) // 2]:
            char_masks[character] = char_masks.get(character, 0) | 1 << num_rows
            num_rows += 1
        new_row_mask = row_mask ^ ((1 << num_rows) - 1)
        row_mask = row_mask | new_row_mask
        vp = vp | new_row_mask
        for character in right[start:end]:
            matches = char_masks.get(character, 0) | vn
            d0 = (((matches & vp) + vp) ^ vp) | matches
            hp = (vn | row_mask ^ (d0 | vp)) << 1 | 1
            vp = (vp & d0) << 1 | row_mask ^ (d0 | hp)
            vn = hp & d0
        # Bits beyond the last row never affect lower bits, so clearing them once per step is enough.
        vp, vn = vp & row_mask, vn & row_mask
        if end + length_diff > 0:
            prefix_mask = (1 << (end + length_diff)) - 1
            distance = (
                end + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
            )
    return distance


def _banded_distances(
    longer: Sequence[str], shorter: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Compute ``levenshtein`` for all pairs, one DP column at a time. Lengths must differ by at most the pair's limit.

    Each pair has a lane in one large integer: one bit per diagonal reachable by a path within the limit (Hyyrö,
    2003), plus a guard bit to stop carries. Both strings are zero-padded, as a common suffix does not affect distance.
    """
    length_diffs = np.array(
        [len(left) - len(right) for left, right in zip(longer, shorter)]
    )
    margins = (limits - length_diffs) // 2
    length = max(map(len, shorter))
    width = max(16, (int(limits.max()) + 9) // 8 * 8)
    rows = np.array(
        [" " * margin + text for margin, text in zip(margins.tolist(), longer)],
        f"U{length + width}",
    )
    rows, columns = (
        texts[:, None].view(np.uint32)
        for texts in (rows, np.array(shorter, f"U{length}"))
    )
    dtype = np.min_scalar_type(max(rows.max(), columns.max()))
    rows = sliding_window_view(rows.astype(dtype), width, axis=1).swapaxes(0, 1)[
        :length
    ]
    columns = columns.astype(dtype).T[:, :, None]
    positions = np.tile(np.arange(width), (len(limits), 1))

    def pack_lanes(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def unpack_lanes(lanes: int) -> np.ndarray:
        lane_bytes = np.frombuffer(
            lanes.to_bytes(positions.size // 8, "little"), np.uint8
        )
        return (
            np.unpackbits(lane_bytes, bitorder="little")
            .view(np.int8)
            .reshape(positions.shape)
        )

    lane_mask = pack_lanes(positions < width - 1)
    lsb_mask = pack_lanes(positions == 0)
    vn = pack_lanes(positions < margins[:, None])
    vp, zero_cost_steps = lane_mask ^ vn, 0
    for start in range(0, length, _COLUMNS_PER_STEP):
        step = slice(start, start + _COLUMNS_PER_STEP)
        match_bits = np.packbits(
            np.equal(rows[step], columns[step], order="C"), bitorder="little"
        )
        for column in match_bits.view(f"V{positions.size // 8}").tolist():
            matches = int.from_bytes(column, "little")
            d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & lane_mask
            hp = vn | lane_mask ^ (d0 | vp)
            d0_shifted = d0 >> 1 & lane_mask
            vp = vp & d0 | lane_mask ^ (d0_shifted | hp)
            vn = d0_shifted & hp
            zero_cost_steps += d0 & lsb_mask
    # Reach the last cell by following the lane's first diagonal, then moving down the last column.
    diagonal_cost = (
        margins + length - unpack_lanes(zero_cost_steps)[:, :16] @ (1 << np.arange(16))
    )
    return diagonal_cost + (unpack_lanes(vp) - unpack_lanes(vn)).sum(
        axis=1, where=positions < (margins + length_diffs)[:, None]
    )


def _count_unmatched_trigrams(left: str, right: str, limit: int) -> int:
    """Count the trigrams of ``left`` with no match in ``right`` at any position reachable within ``limit`` edits.

    One edit changes at most three trigrams (Gravano et al., 2001). Hash collisions can only lower the count.
    """
    length_diff = len(left) - len(right)
    lookbehind = (limit + length_diff) // 2
    lookahead = (limit - length_diff) // 2
    left_trigrams = _positional_trigrams(left, 0)
    right_trigrams = _positional_trigrams(right, lookbehind)
    nearest = right_trigrams.take(
        right_trigrams.searchsorted(left_trigrams), mode="clip"
    )
    return np.count_nonzero(nearest - left_trigrams > lookbehind + lookahead)


def _positional_trigrams(text: str, start: int) -> np.ndarray:
    """Return sorted trigram keys: the hash in the high 32 bits and the position, offset by ``start``, in the low 32."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    hashes = (code_points[:-2] * 2039 + code_points[1:-1]) * 2039 + code_points[2:]
    return np.sort(
        hashes.astype(np.uint64) << 32
        | np.arange(start, start + len(hashes), dtype=np.uint64)
    )


def _distance_lower_bound(left: str, right: str, prefix_len: int) -> int:
    """Compute a lower bound from prefixes, since distance never decreases along a DP diagonal (Ukkonen, 1985)."""
    suffix_len = max(len(left), len(right)) - prefix_len
    return levenshtein(left[:-suffix_len], right[:-suffix_len]) if suffix_len > 0 else 0


def _distance_upper_bound(left: str, right: str, limit: int) -> int:
    """Compute a linear-time upper bound by replacing words until two in a row match. Exit early above ``limit``."""
    left_words = left.split(" ")
    right_words = right.split(" ")
    num_left = len(left_words)
    num_right = len(right_words)
    cost = i = j = 0
    while cost <= limit and (i < num_left or j < num_right):
        if i < num_left and j < num_right and left_words[i] == right_words[j]:
            i, j = i + 1, j + 1
            continue
        next_i, next_j = _find_resync_point(left_words, right_words, i, j)
        cost += max(
            sum(map(len, gap)) + len(gap)
            for gap in (left_words[i:next_i], right_words[j:next_j])
        )
        i, j = next_i, next_j
    return cost


def _find_resync_point(
    left_words: list[str], right_words: list[str], i: int, j: int
) -> tuple[int, int]:
    """Return the nearest indices at which both lists continue with the same bigram or both have ended."""
    left_seen, right_seen = {}, {}
    while True:
        left_bigram = tuple(left_words[i : i + 2])
        right_bigram = tuple(right_words[j : j + 2])
        left_seen.setdefault(left_bigram, i)
        right_seen.setdefault(right_bigram, j)
        for bigram in (left_bigram, right_bigram):
            if bigram in left_seen and bigram in right_seen:
                return left_seen[bigram], right_seen[bigram]
        i, j = i + 1, j + 1
