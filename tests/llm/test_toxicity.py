"""Test that the label model recovers labeling function accuracies and the classifier detects held-out toxic text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tillhouse.llm.label_model import UNLABELLED, fit_label_model
from tillhouse.llm.toxicity import fit_toxicity_model, toxicity_score
from tillhouse.llm.voters import induce_lexicons

LABELS = "doc_id long, toxic int"


def scores(model, docs_df):
    return np.ravel(docs_df.select(toxicity_score(model, col("text"))).collect())


def test_label_model_recovers_accuracies_and_correlations_from_few_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.where(
        y_true[:, None],
        [0.8, 0.6, 0.7, 0.5, 0.3, 0.4],
        [0.02, 0.05, 0.01, 0.03, 0.3, 0.2],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack((votes, votes[:, 5], votes[:, 5]))
    labels = np.where(np.arange(len(y_true)) < 200, y_true, UNLABELLED)
    patterns, counts = np.unique(
        np.column_stack((votes, labels)), axis=0, return_counts=True
    )
    model = fit_label_model(patterns[:, :-1] > 0, counts, patterns[:, -1])

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.04
    )
    assert model.correlations[5, 6] > 0.99 > 0.05 > abs(model.correlations[0, 1])
    assert model.posterior(np.array([[False] * 5 + [True] * 3]))[0] < 0.05
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.95


def test_learns_new_insult_and_detects_it_in_held_out_and_long_texts(spark):
    rng = random.Random(2)

    def generate_toxic_text(num_words):
        # Synthetic insults that share a stem.
        return " ".join(
            [
                generate_text(rng, num_words),
                *(
                    f"grubnak{generate_text(rng, 1)}"
                    for _ in range(2 + num_words // 70)
                ),
            ]
        )

    y_true = np.arange(600) % 7 == 0
    texts = [
        (
            generate_toxic_text
            if is_toxic
            else lambda num_words: generate_text(rng, num_words)
        )(rng.randint(5, 300))
        for is_toxic in y_true
    ]
    labels = [
        *((doc_id, int(y_true[doc_id])) for doc_id in range(200)),
        (0, 1),
        (300, None),
        (None, 1),
        (10**6, 1),
    ]
    docs_df = documents(
        spark, texts + EDGE_CASE_TEXTS, [*range(600), *[None] * len(EDGE_CASE_TEXTS)]
    ).selectExpr("*", "1 AS toxic")
    model = fit_toxicity_model(
        docs_df.union(docs_df.limit(3)),
        spark.createDataFrame(labels, LABELS),
        sample_rows=500,
    )

    assert ((scores(model, documents(spark, texts[200:])) >= 0.5) == y_true[200:]).all()
    edge_case_scores = scores(
        model,
        documents(
            spark,
            [
                generate_toxic_text(100_000),
                generate_text(rng, 100_000),
                *EDGE_CASE_TEXTS,
            ],
        ),
    )
    assert edge_case_scores[0] > 0.5 > edge_case_scores[1:].max()
    assert edge_case_scores[2] == edge_case_scores[3] > 0


def test_lexicon_keeps_terms_that_always_cooccur_with_two_stronger_terms(spark):
    # Number of toxic documents containing each synthetic insult. The last three have borderline evidence.
    doc_freqs = {
        "zug": 40,
        "vok": 39,
        "kib": 25,
        "wup": 20,
        "jaz": 6,
        "quo": 6,
        "yix": 6,
    }
    texts = [
        " ".join([str(i), *(word for word in doc_freqs if i < doc_freqs[word])])
        for i in range(400)
    ]
    labeled_df = documents(spark, texts, toxic=np.arange(400) < 40)
    assert induce_lexicons(labeled_df, 100)[0].entries == [
        "zug",
        "vok",
        "kib",
        "wup",
        "jaz",
        "quo",
    ]


def test_trains_on_handwritten_labeling_functions_without_labels(spark):
    rng = random.Random(3)
    # Synthetic toxic phrases written for this test.
    toxic_phrases = [
        "you are such a stupid idiot",
        "shut up, pathetic loser",
        "worthless moron!!! get lost",
    ]
    texts = [
        f"{generate_text(rng, 30)} {toxic_phrases[i % 3] if i < 30 else ''}"
        for i in range(300)
    ]
    model = fit_toxicity_model(
        documents(spark, texts), spark.createDataFrame([], LABELS)
    )
    assert (
        list(scores(model, documents(spark, texts)) > 0.5)
        == [True] * 30 + [False] * 270
    )


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = fit_toxicity_model(documents(spark, []), spark.createDataFrame([], LABELS))
    assert len(scores(model, documents(spark, []))) == 0
    assert scores(model, documents(spark, EDGE_CASE_TEXTS)).max() < 0.5
