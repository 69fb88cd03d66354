"""Test that the collision rate of fingerprint samples estimates weighted Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tillhouse.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_texts,
    fingerprint_similarity,
)


def generalised_jaccard(left, right):
    left = Counter(left.split())
    right = Counter(right.split())
    return (left & right).total() / (left | right).total()


def test_collision_rate_estimates_generalised_jaccard_similarity(spark):
    rng = random.Random(1)

    def make_reweighted_pair(num_terms, max_repeats):
        words = generate_text(rng, num_terms).split()
        return [
            " ".join(word for word in words for _ in range(rng.randint(1, max_repeats)))
            for _ in range(2)
        ]

    scenarios = [
        [make_reweighted_pair(20, 4) for _ in range(100)],
        [make_reweighted_pair(3, 300) for _ in range(100)],
        [
            (text, " ".join([text] * 5))
            for text in (generate_text(rng, 10) for _ in range(100))
        ],
        [
            (text, f"{text} {generate_text(rng, 900)}")
            for text in (generate_text(rng, 600) for _ in range(100))
        ],
    ]
    pairs = [pair for scenario in scenarios for pair in scenario]
    fingerprints = dict(
        fingerprint_texts(
            documents(spark, [text for pair in pairs for text in pair])
        ).collect()
    )
    pairs_df = spark.createDataFrame(
        [(fingerprints[2 * n], fingerprints[2 * n + 1]) for n in range(len(pairs))],
        ["one", "other"],
    )
    rates = np.ravel(
        pairs_df.select(fingerprint_similarity(col("one"), col("other"))).collect()
    )
    errors = rates - [generalised_jaccard(*pair) for pair in pairs]
    assert errors.reshape(len(scenarios), -1).mean(axis=1) == pytest.approx(
        0, abs=0.025
    )
    assert errors.std() < 0.55 / NUM_SAMPLES**0.5


def test_edge_case_rows_have_well_defined_fingerprints(spark, capsys):
    long_text = generate_text(random.Random(2), 100_000)
    texts = [*EDGE_CASE_TEXTS, "words two", long_text, long_text, long_text]
    ids = [*range(len(texts) - 2), None, None]
    fingerprints_df = fingerprint_texts(
        documents(spark, texts, ids, term=ids, sample=ids, fingerprint=ids)
    )
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out
    rows = fingerprints_df.collect()
    fingerprints = dict(rows)
    assert len(rows) == len(texts) - 1
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {
        4 * NUM_SAMPLES
    }
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == fingerprints[3]
    assert (
        fingerprints[texts.index("  Two  WORDS ")]
        == fingerprints[texts.index("words two")]
    )
    assert fingerprints[None] == fingerprints[texts.index(long_text)]
    assert len(set(fingerprints.values())) == len(fingerprints) - 5
    assert_rows(fingerprint_texts(documents(spark, [])), [])
