"""Test that the transducer-based tokenizer encodes and decodes like the sentencepiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tillhouse.llm.corpus import resolve_tokenizer_path
from tillhouse.llm.piece_model import read_piece_model
from tillhouse.llm.sentence_pieces import (
    SentencePieceTokenizer,
    Detokenizer,
    make_encoder,
)
from tillhouse.llm.transducer import Transducer

PIECE_BPE = "piece_bpe_32k.model"


@pytest.fixture
def unigram_file(tmp_path):
    """Write a small unigram model with synthetic pieces and scores. One piece spans a word boundary."""
    model = ModelProto.FromString(Path(resolve_tokenizer_path(PIECE_BPE)).read_bytes())
    rng = random.Random(1)
    model.trainer_spec.model_type, model.normalizer_spec.remove_extra_whitespaces = (
        TrainerSpec.UNIGRAM,
        True,
    )
    del model.pieces[259:]
    for piece in "▁ t h e i n th he the ▁t ▁the in ▁in e▁t".split():
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    return str(tmp_path / "unigram.model")


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_encode_and_decode_match_sentencepiece(kind, unigram_file):
    path = unigram_file if kind == "unigram" else resolve_tokenizer_path(PIECE_BPE)
    reference = SentencePieceProcessor(model_file=path)
    model = read_piece_model(path)
    encode = make_encoder(Transducer(model))
    decode = Detokenizer(model)
    common = [
        *EDGE_CASE_TEXTS[1:-1],
        *"the in ing tion == -- ** ;\r".split(" "),
        " ",
        " " * 9,
    ]
    fragments = st.one_of(
        st.sampled_from(common),
        st.text(st.characters(codec="utf-8", exclude_characters="▁")),
    )

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(st.lists(fragments, max_size=10).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        ids = encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
        assert decode(ids).to_pylist() == [
            reference.decode(sequence) for sequence in ids.to_pylist()
        ]

    assert_matches_reference()


def test_column_round_trip_handles_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    path = resolve_tokenizer_path(PIECE_BPE)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 30_000, language) for language in SYLLABLES),
        "a▁b ▁",
    ]
    texts.append("x" * 200_001)
    reference = SentencePieceProcessor(model_file=path)
    tokenizer = SentencePieceTokenizer(spark, path)
    encoded_df = documents(spark, texts, ids_too=texts).select(
        "doc_id", tokenizer.encode(col("text")).alias("ids")
    )
    expected = [
        (
            (doc_id, None, None)
            if text is None
            else (doc_id, reference.encode(text), text.replace("▁", " "))
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(encoded_df.withColumn("text", tokenizer.decode(col("ids"))), expected)
    assert_rows(
        documents(spark, []).select(tokenizer.decode(tokenizer.encode(col("text")))), []
    )

    edge_case_ids = [[1, 272, 2, 272], [0, 272], [35, 272], [229, 133, 272, 258], []]
    ids_df = spark.createDataFrame(
        list(zip([*edge_case_ids, [None, -1, 10**6]])), "ids array<int>"
    )
    assert_rows(
        ids_df.select(tokenizer.decode(col("ids"))),
        [(reference.decode(ids),) for ids in [*edge_case_ids, [0, 0, 0]]],
    )


def test_rejects_model_without_byte_fallback(unigram_file):
    model = ModelProto.FromString(Path(unigram_file).read_bytes())
    model.trainer_spec.byte_fallback = False
    Path(unigram_file).write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        read_piece_model(unigram_file)
