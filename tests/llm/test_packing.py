"""Test that sequence packing places every token of every document exactly once, with little padding."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tillhouse.llm import words
from tillhouse.llm.corpus import resolve_tokenizer_path
from tillhouse.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tillhouse.llm.tokenizing import make_encoder

WORD_BPE = "word_bpe_49k.json"


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 500)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = make_encoder(tokenizer_json)
    fragments = st.one_of(
        st.sampled_from([*EDGE_CASE_TEXTS[1:], *"aZÉ×÷.,!'s \ń"]), st.text(max_size=3)
    )

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    def check_token_ids(texts):
        ids, offsets = encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    check_token_ids()


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    config = PackingConfig(capacity=64, open_windows=3, max_padding=2, fan_in=2)
    texts = [
        *(generate_text(rng, rng.choice([1, 5, 11, 12, 40])) for _ in range(200)),
        generate_text(rng, 9000),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark, texts, ids_too=texts, source=texts, offset=texts
    ).repartition(5)
    pieces_df = pack_documents(docs, resolve_tokenizer_path(WORD_BPE), 2, config)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 64, padding_id=7).collect()
    }

    restored = defaultdict(list)
    filled_positions = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        assert piece.start == len(restored[piece.doc_id, piece.doc_tokens])
        positions = range(piece.offset, piece.offset + piece.length)
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id, piece.doc_tokens] += ids[positions].tolist()
        filled_positions[piece.sequence_id] += positions
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert restored == {(doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)}
    for sequence_id, sequence in sequences.items():
        assert sorted(filled_positions[sequence_id]) == list(range(sequence.length))
        assert np.frombuffer(sequence.ids, "<u4")[sequence.length :].tolist() == [7] * (
            64 - sequence.length
        )
    assert sum(sequence.length < 62 for sequence in sequences.values()) <= 1


def test_uses_best_fit_and_emits_fullest_window(spark):
    docs = documents(
        spark, ["a " * (length - 1) for length in (5, 7, 2, 6, 4, 5)]
    ).coalesce(1)
    pieces_df = pack_documents(
        docs,
        resolve_tokenizer_path(WORD_BPE),
        2,
        PackingConfig(10, open_windows=2, max_padding=10),
    )
    expected = [(1, 0, 0), (2, 0, 7), (3, 1, 0), (4, 1, 6), (0, 2, 0), (5, 2, 5)]
    assert_rows(pieces_df.select("doc_id", "sequence_id", "offset"), expected)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, ["a", "a", None], [1, 1, None])
    pieces_df = pack_documents(docs, resolve_tokenizer_path(WORD_BPE), 2)
    assert_rows(
        pieces_df.select("doc_id", "length", "offset"),
        [(1, 2, 0), (1, 2, 2), (None, 1, 4)],
    )
    assert_rows(pack_documents(docs.limit(0), resolve_tokenizer_path(WORD_BPE), 2), [])
