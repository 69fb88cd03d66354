"""Test language identification on held-out texts and against the standard naive Bayes formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tillhouse.llm.language import NGramConfig, fit_language_model, predict_language


def predict_languages(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts)
        .select(predict_language(spark, model, col("text")))
        .collect()
    ]


def test_classifies_held_out_documents_using_full_text(spark):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [10, 2, 1], k=300)
    texts = [generate_text(rng, rng.randint(3, 40), language) for language in languages]
    train_labels = [*languages[:200], None, "north"]
    model = fit_language_model(
        documents(
            spark,
            [*texts[:200], texts[0], None],
            lang=train_labels,
            language=train_labels[::-1],
        )
    )
    mixed_language_text = (
        f"{generate_text(rng, 20_000)} {generate_text(rng, 80_000, 'south')}"
    )
    predictions = predict_languages(spark, model, [*texts[200:], mixed_language_text])
    assert [language for language, _ in predictions] == [*languages[200:], "south"]

    for text, (language, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_scores_match_naive_bayes_formula(spark):
    def count_ngrams(text):
        return Counter(
            [*text.replace(" ", ""), *map("".join, zip(f" {text}", f"{text} "))]
        )

    train_texts = {"x": "ab ab ba", "y": "bb ab c"}
    vocab = sum(map(count_ngrams, train_texts.values()), Counter())
    joint = {
        language: math.prod(
            (counts[ngram] + 1) / (counts.total() + len(vocab))
            for ngram in count_ngrams("ab b").elements()
        )
        for language, counts in zip(
            train_texts, map(count_ngrams, train_texts.values())
        )
    }
    model = fit_language_model(
        documents(spark, list(train_texts.values()), lang=list(train_texts)),
        NGramConfig(2),
        smoothing=1,
    )
    [(language, score)] = predict_languages(spark, model, ["AB, b"])
    assert (language, score) == (
        max(joint, key=joint.get),
        pytest.approx(max(joint.values()) / sum(joint.values())),
    )


def test_handles_ties_and_empty_input(spark):
    tied_df = documents(spark, ["same"] * 4, lang=["b", "a", "b", "a"])
    assert predict_languages(spark, fit_language_model(tied_df), ["same"]) == [
        ("a", 0.5)
    ]
    assert predict_languages(spark, fit_language_model(tied_df.limit(0)), ["same"]) == [
        ("und", 0)
    ]
    assert predict_languages(spark, fit_language_model(tied_df), []) == []
