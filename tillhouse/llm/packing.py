"""Pack tokenized documents into training sequences with bounded-space best fit (Csirik and Johnson, 2001).

Each partition streams its documents through a fixed number of open windows (bins). A document goes to the fullest
window it fits in. If it fits in none, the fullest is emitted and a new one opened. Windows still open at the end are
tree-merged across partitions. Only those unassigned pieces are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import Batches, map_batches, iter_text_slices
from tillhouse.llm.tokenizing import make_encoder
from tillhouse.operators.joins import union_by_name
from tillhouse.scratch import materialize_as_table

ID_BYTES = 4
PIECES_PER_BATCH = 1024

_LEVEL_SHIFT, _SOURCE_SHIFT = 58, 32


class PackingConfig(NamedTuple):
    """Settings for packing sequences of ``capacity`` tokens, with up to ``open_windows`` open per partition.

    A window that would be emitted with more than ``max_padding`` free slots is first filled with a prefix of the
    document that did not fit; ``max_padding = capacity`` splits only documents longer than a sequence. Each merge task
    combines the unassigned pieces of ``fan_in`` partitions.
    """

    capacity: int = 4096
    open_windows: int = 64
    max_padding: int = 16
    fan_in: int = 8


class _Piece(NamedTuple):
    id: Any
    doc_tokens: int
    start: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them, returning one row per document piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. ``ids`` stores the token ids as little-endian 32-bit integers. Sequences
    have no gaps, and all but one need at most ``max_padding`` padding tokens. Sequence ids are unique but not
    consecutive, and depend on the partitioning.

    Null or empty text encodes to just ``end_id``, and long text spans as many sequences as needed. Every row is packed,
    including duplicates and rows with a null id. Ties between equally full windows go to the one that reached that size
    first. Other columns are ignored, and empty input produces an empty result.
    """
    if (
        min(packing.capacity, packing.open_windows) < 1
        or packing.max_padding < 0
        or packing.fan_in < 2
    ):
        raise ValueError(f"Cannot pack with {packing}")
    texts = documents.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    schema = StructType.fromDDL(
        f"id {texts.schema['id'].dataType.simpleString()}, doc_tokens long, start long, ids binary, "
        "length long, sequence_id long, offset long, source long"
    )
    arrow_schema = to_arrow_schema(schema)
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    pieces = map_batches(
        texts,
        partial(_pack_partition, tokenizer, end_id, packing, arrow_schema),
        schema,
    )

    assigned_dfs = []
    for level in count(1):
        pieces = materialize_as_table(pieces)
        assigned_dfs.append(pieces.where("sequence_id IS NOT NULL"))
        unassigned = pieces.where("sequence_id IS NULL").withColumn(
            "source", expr(f"source div {packing.fan_in}")
        )
        is_last = not unassigned.agg(F.max("source")).first()[0]
        pieces = unassigned.groupBy("source").applyInArrow(
            _make_merge_fn(packing, arrow_schema, level, is_last), schema
        )
        if is_last:
            break
    columns = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return union_by_name([*assigned_dfs, pieces]).select(
        col("id").alias(id_column), *columns
    )


def assemble_sequences(pieces: DataFrame, capacity: int, padding_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``capacity``, the unpadded ``length`` and ``offsets``.

    The offsets mark the start of each piece, so a trainer can build the attention mask.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    padding = repeat(
        lit(padding_id.to_bytes(ID_BYTES, "little").hex()),
        (capacity - col("length")).cast("int"),
    )
    ids = unhex(
        concat(
            array_join(transform("pieces.ids", lambda piece_ids: F.hex(piece_ids)), ""),
            padding,
        )
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), "length", col("pieces.offset").alias("offsets")
    )


class _WindowPacker:
    """Best-fit packer for one task's open windows. Its methods yield one output row per emitted piece."""

    def __init__(self, packing: PackingConfig, level: int, source: int):
        self._packing, self._source = packing, source
        self._sequence_ids = count(level << _LEVEL_SHIFT | source << _SOURCE_SHIFT)
        self._by_room: list[tuple[int, list[_Piece]]] = []

    def place(self, pieces: Iterable[_Piece]) -> Iterator[tuple]:
        capacity = self._packing.capacity
        for piece in pieces:
            for start in range(0, _count_tokens(piece), capacity):
                yield from self._place_short(_part(piece, start, start + capacity))

    def hand_over(self) -> Iterator[tuple]:
        """Yield the pieces in open windows with a null sequence id, to be packed by a later merge."""
        for _, window in self._by_room:
            yield from self._rows(window, None)

    def close(self) -> Iterator[tuple]:
        """Flush the open windows, repacking those that would exceed ``max_padding``."""
        repacker = _WindowPacker(
            self._packing._replace(open_windows=1), 0, self._source
        )
        repacker._sequence_ids = self._sequence_ids
        for free_slots, window in self._by_room:
            yield from (
                self._emit(window)
                if free_slots <= self._packing.max_padding
                else repacker.place(window)
            )
        for _, window in repacker._by_room:
            yield from self._emit(window)

    def _place_short(self, piece: _Piece) -> Iterator[tuple]:
        free_slots, window = self._packing.capacity, []
        best_fit_index = bisect_left(
            self._by_room, _count_tokens(piece), key=itemgetter(0)
        )
        if best_fit_index < len(self._by_room):
            free_slots, window = self._by_room.pop(best_fit_index)
        elif (
            _count_tokens(piece) < free_slots
            and len(self._by_room) == self._packing.open_windows
        ):
            gap, fullest_window = self._by_room.pop(0)
            if gap > self._packing.max_padding:
                yield from self._emit([*fullest_window, _part(piece, 0, gap)])
                yield from self._place_short(_part(piece, gap, _count_tokens(piece)))
                return
            yield from self._emit(fullest_window)
        window.append(piece)
        if free_slots == _count_tokens(piece):
            yield from self._emit(window)
        else:
            insort(
                self._by_room,
                (free_slots - _count_tokens(piece), window),
                key=itemgetter(0),
            )

    def _emit(self, window: list[_Piece]) -> Iterator[tuple]:
        return self._rows(window, next(self._sequence_ids))

    def _rows(self, window: list[_Piece], sequence_id: int | None) -> Iterator[tuple]:
        offset = 0
        for piece in window:
            yield *piece, _count_tokens(piece), sequence_id, offset, self._source
            offset += _count_tokens(piece)


def _count_tokens(piece: _Piece) -> int:
    return len(piece.ids) // ID_BYTES


def _part(piece: _Piece, start: int, end: int) -> _Piece:
    return _Piece(
        piece.id,
        piece.doc_tokens,
        piece.start + start,
        piece.ids[start * ID_BYTES : end * ID_BYTES],
    )


def _pack_partition(
    tokenizer: Broadcast,
    end_id: int,
    packing: PackingConfig,
    schema: pa.Schema,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    packer = _WindowPacker(packing, 0, TaskContext.get().partitionId())
    yield from _as_batches(
        packer.place(_tokenize_batches(tokenizer, end_id, batches)), schema
    )
    yield from _as_batches(packer.hand_over(), schema)


def _tokenize_batches(
    tokenizer: Broadcast, end_id: int, batches: Batches
) -> Iterator[_Piece]:
    encode = None
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        encode = encode or make_encoder(tokenizer.value)
        for row_slice, texts in iter_text_slices(batch["text"]):
            ids, offsets = encode(texts)
            for doc_id, (start, end) in zip(
                batch["id"][row_slice].to_pylist(), pairwise(offsets.tolist())
            ):
                yield _Piece(
                    doc_id, end - start + 1, 0, ids[start:end].tobytes() + end_id_bytes
                )


def _make_merge_fn(
    packing: PackingConfig, schema: pa.Schema, level: int, is_last: bool
):
    def merge(unassigned: pa.Table) -> pa.Table:
        # Longest-first order packs best. The remaining sort keys make task retries deterministic.
        ordered = unassigned.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _Piece._fields),
            ]
        )
        packer = _WindowPacker(packing, level, ordered["source"][0].as_py())
        pieces = (
            _Piece(**row)
            for batch in ordered.select(_Piece._fields).to_batches(4096)
            for row in batch.to_pylist()
        )
        merged_batches = list(_as_batches(packer.place(pieces), schema))
        merged_batches += _as_batches(
            packer.close() if is_last else packer.hand_over(), schema
        )
        return pa.Table.from_batches(merged_batches, schema)

    return merge


def _as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, PIECES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
