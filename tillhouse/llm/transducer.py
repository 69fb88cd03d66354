"""SentencePiece encoding implemented as a weighted finite-state transducer from bytes to piece ids.

The model compiles to three transducers. The normalizer adds the leading space and maps the word boundary marker to a
space. The lexicon is a trie that consumes a piece's bytes, emits its id weighted by the piece's cost and returns to the
root. Byte fallback emits one id per byte of an out-of-vocabulary character. Composing them with a text gives an acyclic
lattice, and the encoding is its shortest path in the tropical (min-plus) semiring.

For a unigram model, the cost is the negated score. A BPE model has no such costs, but its encodings form a regular
language: a sequence is valid if and only if no merge applies across adjacent pieces (Berglund, Martens and van der
Merwe, 2024). For BPE, each state therefore tracks the last piece, and an arc that would merge with it has infinite
cost.
"""

from collections.abc import Mapping
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import buffers, sizes_to_offsets
from tillhouse.llm.piece_model import WORD_MARK, PieceModel

_NEVER = np.iinfo(np.int32).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PAIR_CACHE_BITS = 20
_SMALL_ARC_COUNT = 64


class Transducer:
    """The compiled normalizer, lexicon and byte fallback of a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._adds_space = model.adds_space
        self._squeezes_spaces = model.squeezes_spaces
        self._byte_ids = model.byte_ids
        self._next_state, self._piece_at = _build_trie(model.pieces)
        self.keeps_words_apart = not any(
            " " in text.lstrip(" ") for text in model.pieces
        )
        if model.is_bpe:
            self._costs = np.ones(len(model.scores))
            self._merges = _Merges(model.pieces, model.scores)
            self._costs[self._merges.unreachable] = np.inf
        else:
            self._costs, self._merges = -model.scores, None
            # An unknown character costs 10 more than the rarest piece. The cost is assigned to its first byte.
            unknown_cost = 10 + self._costs[list(model.pieces.values())].max()
            self._costs[self._byte_ids] = np.where(
                np.arange(256) >> 6 == 2, 0, unknown_cost
            )

    def normalise(self, texts: pa.StringArray) -> pa.StringArray:
        """Apply the model's deterministic whitespace normalization to each text."""
        if self._squeezes_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, WORD_MARK, " ")
        if self._adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return texts

    def shortest_paths(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids on each normalized text's shortest path, and the per-text offsets.

        The lattices of all texts are concatenated, with one state per byte. A state that no arc spans is a cut point
        that lies on every path, so the segments between cut points are searched together, one depth at a time.
        """
        data, offsets = buffers(texts)
        starts, ends, pieces = self._compose(data, offsets)
        span_deltas = np.bincount(starts + 1, minlength=len(data) + 1) - np.bincount(
            ends, minlength=len(data) + 1
        )
        is_cut = np.cumsum(span_deltas) == 0
        cuts = np.flatnonzero(is_cut)
        depths = ends - np.repeat(cuts[:-1], np.diff(cuts))[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]

        search = _ViterbiSearch(self._costs, self._merges, is_cut)
        sizes = np.bincount(depths)[1:]
        levels = sizes_to_offsets(
            sizes[: np.flatnonzero(sizes >= _SMALL_ARC_COUNT).max(initial=-1) + 1]
        ).tolist()
        for start, stop in pairwise(levels):
            search.relax_together(
                starts[start:stop], ends[start:stop], pieces[start:stop]
            )
        search.relax_in_turn(
            starts[levels[-1] :], ends[levels[-1] :], pieces[levels[-1] :]
        )

        backpointers = search.came_from
        last_piece = search.last_piece
        on_path = np.zeros(len(data) + 1, bool)
        states = cuts[1:]
        while len(states):
            on_path[states] = True
            states = backpointers[states][~is_cut[backpointers[states]]]
        return last_piece[on_path], np.cumsum(on_path)[offsets]

    def _compose(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each lattice arc's start, end and piece id by traversing the trie from all characters at once."""
        is_char_start = np.append(data >> 6 != 2, True)
        is_text_end = np.bincount(offsets, minlength=len(data) + 1) > 0
        starts = np.flatnonzero(is_char_start[:-1])
        byte_to_char = np.cumsum(is_char_start) - 1
        in_vocab = np.zeros(len(starts), bool)
        ends = starts
        states = np.zeros(len(starts), np.int64)
        arcs = []
        while len(starts):
            states = self._next_state.get(states << 8 | data[ends], 0).astype(np.int64)
            ends = ends + 1
            accepting = np.flatnonzero(self._piece_at[states] >= 0)
            arcs.append(
                (starts[accepting], ends[accepting], self._piece_at[states[accepting]])
            )
            char_indices = byte_to_char[starts[accepting]]
            in_vocab[
                char_indices[byte_to_char[ends[accepting]] == char_indices + 1]
            ] = True
            active = np.flatnonzero((states > 0) & ~is_text_end[ends])
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        fallback_positions = np.flatnonzero(~in_vocab[byte_to_char[:-1]])
        arcs.insert(
            0,
            (
                fallback_positions,
                fallback_positions + 1,
                self._byte_ids[data[fallback_positions]],
            ),
        )
        return tuple(np.concatenate(column) for column in zip(*arcs))


class _ViterbiSearch:
    """Tracks the best path to each lattice state from the previous cut point: distance, last piece and backpointer."""

    def __init__(self, costs: np.ndarray, merges: "_Merges | None", is_cut: np.ndarray):
        self._costs = costs
        self._merges = merges
        self._is_cut = is_cut
        self._distance = np.full(len(is_cut), np.inf)
        self.last_piece = np.zeros(len(is_cut), np.int32)
        self.came_from = np.zeros(len(is_cut), np.intp)

    def relax_together(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> None:
        """Relax arcs in one vectorized step. The distances of their start states must already be final."""
        costs = self._costs[pieces]
        interior = np.flatnonzero(~self._is_cut[starts])
        costs[interior] += self._distance[starts[interior]]
        if self._merges:
            costs[
                interior[
                    self._merges.would_join(
                        self.last_piece[starts[interior]], pieces[interior]
                    )
                ]
            ] = np.inf
        np.minimum.at(self._distance, ends, costs)
        best = np.flatnonzero(costs == self._distance[ends])
        self.last_piece[ends[best]], self.came_from[ends[best]] = (
            pieces[best],
            starts[best],
        )

    def relax_in_turn(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> None:
        """Relax arcs sequentially, which is faster at the deep levels of a very long word."""
        would_merge = cache(
            lambda left, right: self._merges.would_join(
                np.array([left]), np.array([right])
            )[0]
        )
        arrays = (
            self._costs,
            self._is_cut,
            self._distance,
            self.last_piece,
            self.came_from,
        )
        costs, is_cut, distance, last_piece, backpointers = map(memoryview, arrays)
        for start, end, piece in zip(*map(memoryview, (starts, ends, pieces))):
            if is_cut[start] or not (
                self._merges and would_merge(last_piece[start], piece)
            ):
                cost = costs[piece] + (0 if is_cut[start] else distance[start])
                if cost <= distance[end]:
                    distance[end], last_piece[end], backpointers[end] = (
                        cost,
                        piece,
                        start,
                    )


class _Merges:
    """Detects BPE merges across the boundary of two adjacent pieces, using each piece's own merge history."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        splits = (
            (text[:i], text[i:], piece_id)
            for text, piece_id in pieces.items()
            for i in range(1, len(text))
        )
        merges = (
            (pieces[a], pieces[b], piece_id)
            for a, b, piece_id in splits
            if a in pieces and b in pieces
        )
        self._rank_of = _HashTable(
            {left << 32 | right: ranks[piece_id] for left, right, piece_id in merges}
        )
        histories = [[(_NEVER, piece_id, piece_id)] for piece_id in range(len(scores))]
        for text, piece_id in pieces.items():
            histories[piece_id] = _merge_history(text, pieces, ranks)
        self._first_steps = sizes_to_offsets(
            np.array([len(history) for history in histories])
        )
        self._next_rank, self._left_end, self._right_end = np.array(
            [s for steps in histories for s in steps]
        ).T.copy()
        self.unreachable = np.flatnonzero(
            self._left_end[self._first_steps[1:] - 1] != np.arange(len(scores))
        )
        self._remembered: np.ndarray | None = None

    def would_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would merge across each pair. Recent results are stored in a fixed-size cache."""
        if self._remembered is None:
            self._remembered = np.full(1 << _PAIR_CACHE_BITS, -1, np.int64)
        pairs = left.astype(np.int64) << 32 | right
        slots = _hash_to_slots(pairs, _PAIR_CACHE_BITS)
        entries = self._remembered[slots]
        miss = np.flatnonzero(entries >> 1 != pairs)
        if len(miss):
            self._remembered[slots[miss]] = entries[miss] = pairs[
                miss
            ] << 1 | self._replay(left[miss], right[miss])
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories by rank, leftmost first, until a cross-boundary merge applies or none remain."""
        merged = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_steps[left]
        right = self._first_steps[right]
        while len(pending):
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            boundary_rank = self._rank_of.get(
                self._right_end[left] << 32 | self._left_end[right], _NEVER
            )
            merged[pending] = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            active = ~merged[pending] & (np.minimum(left_rank, right_rank) < _NEVER)
            left = (left + (left_rank <= right_rank))[active]
            right = (right + (left_rank > right_rank))[active]
            pending = pending[active]
        return merged


class _HashTable:
    """A linear-probing hash table with non-negative integer keys and values, and vectorized lookups."""

    def __init__(self, entries: Mapping[int, int]):
        self._bits = len(entries).bit_length() + 2
        occupied: dict[int, int] = {}
        for key, slot in zip(
            entries,
            _hash_to_slots(np.array(list(entries), np.int64), self._bits).tolist(),
        ):
            while slot in occupied:
                slot += 1
            occupied[slot] = key
        self._keys = np.full((1 << self._bits) + len(entries), -1, np.int64)
        self._values = np.zeros(len(self._keys), np.int32)
        self._keys[list(occupied)], self._values[list(occupied)] = list(entries), list(
            entries.values()
        )

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        slots = _hash_to_slots(keys, self._bits)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] += 1
            slot_keys[probing] = self._keys[slots[probing]]
            probing = probing[
                (slot_keys[probing] != keys[probing]) & (slot_keys[probing] >= 0)
            ]
        return np.where(slot_keys >= 0, self._values[slots], default)


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * _GOLDEN_RATIO >> (64 - bits)).view(np.int64)


def _build_trie(pieces: Mapping[str, int]) -> tuple[_HashTable, np.ndarray]:
    """Return the trie's transitions, keyed by state and byte, and the piece id accepted at each state (-1 if none)."""
    transitions, final_states = {}, {}
    for text, piece_id in pieces.items():
        state = 0
        for byte in text.encode():
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
        final_states[state] = piece_id
    state_to_piece = np.full(len(transitions) + 1, -1, np.int32)
    state_to_piece[list(final_states)] = list(final_states.values())
    return _HashTable(transitions), state_to_piece


def _merge_history(
    text: str, pieces: Mapping[str, int], ranks: list[int]
) -> list[tuple[int, int, int]]:
    """Run BPE on a piece's characters and return (next merge rank, first symbol id, last symbol id) for each step."""
    symbols, history = list(text), []
    while True:
        merges = (pieces.get(left + right) for left, right in pairwise(symbols))
        rank, index = min(
            ((ranks[x], index) for index, x in enumerate(merges) if x is not None),
            default=(_NEVER, 0),
        )
        history.append((rank, pieces[symbols[0]], pieces[symbols[-1]]))
        if rank == _NEVER:
            return history
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
