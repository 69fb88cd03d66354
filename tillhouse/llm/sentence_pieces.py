"""SentencePiece encoding and decoding of text columns, using a transducer that is compiled once and broadcast."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from tillhouse.llm.batches import (
    Batches,
    Kernel,
    iter_bounded_slices,
    broadcast,
    buffers,
    from_buffers,
    map_batches,
    map_texts,
    sizes_to_offsets,
    iter_text_slices,
)
from tillhouse.llm.piece_model import PieceModel, read_piece_model
from tillhouse.llm.transducer import Transducer
from tillhouse.llm.words import (
    WordEncoder,
    EncodedWords,
    to_python_list,
    dictionary_encode_words,
)

IDS_PER_SLICE = 1 << 20

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class SentencePieceTokenizer:
    """A tokenizer whose output matches the ``sentencepiece`` library for the same model file.

    All methods work row by row without a shuffle. Duplicate rows are encoded independently, and empty input produces
    an empty result.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        model = read_piece_model(model_file)
        self._transducer = broadcast(spark, Transducer(model))
        self._speller = broadcast(spark, Detokenizer(model))

    def tokenize(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id, token ``ids`` and a ``round_trip`` flag for whether they decode to the original text.

        Equivalent to ``encode`` followed by ``decode``, but streams small slices through a single worker. Other columns
        are ignored.
        """
        texts = documents.select(
            col(id_column).alias("id"), col(text_column).cast("string").alias("text")
        )
        schema = f"id {dict(texts.dtypes)['id']}, ids array<int>, round_trip boolean"
        tokenized = map_batches(
            texts, partial(_tokenize, self._transducer, self._speller), schema
        )
        return tokenized.withColumnRenamed("id", id_column)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without truncation. Empty text returns an empty array, and null returns null.

        Ties between shortest paths go to the one with the longer final piece.
        """
        load_transducer = self._transducer
        return when(
            text.isNotNull(),
            map_texts(text, lambda: make_encoder(load_transducer()), "array<int>"),
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to the original text, except that word boundary markers become spaces.

        A null array returns null. Control ids are skipped, null and unknown ids decode to the unknown piece, and
        invalid UTF-8 bytes decode to U+FFFD.
        """
        load_detokenizer = self._speller

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            detokenizer = load_detokenizer()
            for batch in batches:
                lengths = pc.fill_null(pc.list_value_length(batch), 0).to_numpy()
                texts = [
                    detokenizer(batch[row_slice])
                    for row_slice in iter_bounded_slices(lengths, IDS_PER_SLICE)
                ]
                yield pc.if_else(
                    batch.is_valid(),
                    pa.concat_arrays(texts),
                    pa.scalar(None, pa.string()),
                )

        return decode_batches(ids.cast("array<int>"))


def make_encoder(transducer: Transducer) -> Kernel:
    """Build an encoder from texts to token id lists. If no arc spans two words, each distinct word is encoded once."""
    word_encoder = WordEncoder(partial(_encode_words, transducer))

    def encode(texts: pa.StringArray) -> pa.ListArray:
        ids, offsets = word_encoder(
            _pretokenize(transducer.normalise(texts), transducer.keeps_words_apart)
        )
        return pa.ListArray.from_arrays(offsets, ids)

    return encode


class Detokenizer:
    """Decodes token ids to text. This is the inverse of the transducer and has only one path per input."""

    def __init__(self, model: PieceModel):
        normal = {piece_id: text.encode() for text, piece_id in model.pieces.items()}
        prefix = b" " if model.adds_space or model.squeezes_spaces else b""
        leading = {
            piece_id: text.removeprefix(prefix) for piece_id, text in normal.items()
        }
        fallback = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(model.byte_ids.tolist())
        }
        fallback[model.unknown_id] = model.unknown_text.encode()
        piece_ids = range(len(model.scores))
        piece_bytes = [
            lookup.get(i, b"")
            for lookup in (normal | fallback, leading | fallback)
            for i in piece_ids
        ]
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._unknown = model.unknown_id
        self._visible = np.array([bool(piece_bytes[i]) for i in piece_ids])

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = pc.fill_null(id_lists.flatten(), self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._visible)), ids, self._unknown)
        offsets = sizes_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        leading_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[leading_positions[leading_positions < offsets[1:]]] += len(self._visible)
        data, byte_offsets = buffers(self._spellings.take(ids))
        texts = from_buffers(data, byte_offsets[offsets], pa.binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in to_python_list(texts)
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
            )


def _tokenize(
    transducer: Callable[[], Transducer],
    speller: Callable[[], Detokenizer],
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    encode = make_encoder(transducer())
    decode = speller()
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            ids = encode(texts)
            nullable_ids = pc.if_else(
                batch["text"][row_slice].is_valid(), ids, pa.scalar(None, ids.type)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"][row_slice],
                    "ids": nullable_ids,
                    "round_trip": pc.equal(decode(ids), texts),
                }
            )


def _pretokenize(texts: pa.StringArray, split_on_spaces: bool) -> EncodedWords:
    """Split normalized texts before each run of spaces if ``split_on_spaces`` is set; otherwise keep them whole."""
    data, offsets = buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return dictionary_encode_words(
        from_buffers(data, boundaries, pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def _encode_words(transducer: Transducer, words: pa.StringArray) -> pa.BinaryArray:
    ids, offsets = transducer.shortest_paths(words)
    return from_buffers(ids.tobytes(), ids.itemsize * offsets, pa.binary())
