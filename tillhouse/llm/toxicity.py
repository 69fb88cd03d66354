"""A toxicity classifier trained with weak supervision.

Labelling functions (lexicons and patterns) vote on every document. A generative label model estimates their accuracies
and correlations from vote pattern counts. Its posteriors are the soft labels for a logistic regression, which also uses
features the votes do not capture: which entries matched, the match density, and the other words in the text.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from tillhouse.llm.batches import (
    binary_as_rows,
    map_texts,
    offsets_to_segment_ids,
    rows_as_binary,
)
from tillhouse.llm.label_model import UNLABELLED, LabelModel, fit_label_model, logistic
from tillhouse.llm.voters import MANUAL_VOTERS, VoterEnsemble, Voter, induce_lexicons
from tillhouse.llm.words import hashes
from tillhouse.operators.joins import maybe_sharing_keys
from tillhouse.scratch import materialize_as_table

MAX_LABELLING_FUNCTIONS = 20
ENTRY_BUCKETS = 256
WORD_BUCKETS = 128
RIDGE_PENALTY = 1.0
MAX_NEWTON_STEPS = 30


class ToxicityModel(NamedTuple):
    """The voter ensemble, the fitted label model and the linear classifier weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = MANUAL_VOTERS,
    *,
    sample_rows: int = 20_000,
    max_cues: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on all documents. ``labels`` marks a possibly empty subset as 1 (toxic) or 0.

    The label model is fitted on vote counts from every document. Additional lexicons are induced from about
    ``sample_rows`` labelled documents. The classifier is fitted on a similarly sized sample of all documents, capped at
    twice that size. Both samples are selected by id hash. Null labels and labels with unmatched or null ids are
    ignored, and an id with conflicting labels is treated as toxic. Other columns are ignored. If there are no
    documents, the model classifies everything as non-toxic.
    """
    texts = documents.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    labels = materialize_as_table(
        labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    label_sample = _sample(labels, sample_rows)
    examples = materialize_as_table(
        maybe_sharing_keys(texts, label_sample, ["id"])
        .distinct()
        .join(label_sample, "id")
    )
    panel = VoterEnsemble([*voters, *induce_lexicons(examples, max_cues)])
    if not 0 < len(panel.voters) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"The table of vote patterns is bounded only for 1 to {MAX_LABELLING_FUNCTIONS} voters"
        )

    label_model = _fit_label_model_from_texts(texts, labels, panel)
    return ToxicityModel(
        panel,
        label_model,
        _fit_classifier(texts, labels, panel, label_model, sample_rows),
    )


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the toxicity probability of the untruncated text. Null is treated as empty; scores are deterministic."""
    return map_texts(
        text, lambda: partial(_score, model.panel, model.weights), "double"
    )


def _sample(df: DataFrame, sample_size: int) -> DataFrame:
    fraction = sample_size / max(df.count(), 1)
    return df.filter(
        shiftrightunsigned(xxhash64("id", lit("sample")), 32) < fraction * 2**32
    )


def _with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    label = coalesce(col("toxic").cast("int"), lit(UNLABELLED))
    return df.join(labels, "id", "left").withColumn("label", label)


def _fit_label_model_from_texts(
    texts: DataFrame, labels: DataFrame, panel: VoterEnsemble
) -> LabelModel:
    votes = texts.select(
        "id",
        map_texts(
            col("text"), lambda: partial(_compute_vote_bitmasks, panel), "long"
        ).alias("votes"),
    )
    pattern_counts = (
        _with_label(votes.groupBy("id", "votes").count(), labels)
        .groupBy("votes", "label")
        .sum("count")
    )
    bitmasks, gold_labels, counts = (
        column.to_numpy() for column in pattern_counts.toArrow().columns
    )
    return fit_label_model(
        (bitmasks[:, None] >> np.arange(len(panel.voters)) & 1).astype(bool),
        counts,
        gold_labels,
    )


def _fit_classifier(
    texts: DataFrame,
    labels: DataFrame,
    panel: VoterEnsemble,
    label_model: LabelModel,
    sample_rows: int,
) -> np.ndarray:
    packed_features = map_texts(
        col("text"), lambda: partial(_pack_features, panel), "binary"
    )
    featurized = (
        _sample(texts, sample_rows).select("id", packed_features.alias("x")).distinct()
    )
    sample = (
        _with_label(featurized, labels)
        .select("x", "label")
        .limit(2 * sample_rows)
        .toArrow()
    )
    if not len(sample):
        return -_features(panel, pa.array([""]))[0].astype(np.float64)
    features = (
        binary_as_rows(sample["x"].combine_chunks()).view(np.float16).astype(np.float32)
    )
    gold_labels = sample["label"].to_numpy()
    posterior = label_model.posterior(features[:, : len(panel.voters)] > 0)
    return _logistic_regression(
        features, np.where(gold_labels == UNLABELLED, posterior, gold_labels)
    )


def _logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights by minimizing cross-entropy against soft targets, with a ridge penalty and damped Newton steps."""
    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = logistic(features @ weights)
        gradient = (probabilities - targets).astype(
            np.float32
        ) @ features + RIDGE_PENALTY * weights
        scaled_features = (
            features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            scaled_features.T @ scaled_features + RIDGE_PENALTY * np.eye(len(weights)),
            gradient,
        )
        weights -= step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-3:
            break
    return weights.astype(np.float64)


def _features(panel: VoterEnsemble, texts: pa.StringArray) -> np.ndarray:
    """Build the feature matrix: votes, intercept, log match and word counts, hashed entries and term frequencies."""
    votes, words, match_rows, match_entries = panel.poll(texts)
    n_texts = len(texts)
    word_counts = np.diff(words.offsets)
    entry_features = np.zeros((n_texts, ENTRY_BUCKETS))
    entry_features[match_rows, match_entries % ENTRY_BUCKETS] = 1
    word_buckets = (hashes(words.vocabulary) % WORD_BUCKETS).astype(np.intp)[
        words.codes
    ]
    bucket_counts = np.bincount(
        offsets_to_segment_ids(words.offsets) * WORD_BUCKETS + word_buckets,
        minlength=n_texts * WORD_BUCKETS,
    )
    term_frequencies = (
        bucket_counts.reshape(n_texts, WORD_BUCKETS)
        / np.maximum(word_counts, 1)[:, None]
    )
    log_counts = np.log1p([np.bincount(match_rows, minlength=n_texts), word_counts]).T
    return np.hstack(
        (votes, np.ones((n_texts, 1)), log_counts, entry_features, term_frequencies),
        dtype=np.float32,
    )


def _compute_vote_bitmasks(panel: VoterEnsemble, texts: pa.StringArray) -> pa.Array:
    return pa.array(panel.poll(texts).votes @ (1 << np.arange(len(panel.voters))))


def _pack_features(panel: VoterEnsemble, texts: pa.StringArray) -> pa.Array:
    return rows_as_binary(_features(panel, texts).astype(np.float16))


def _score(
    panel: VoterEnsemble, weights: np.ndarray, texts: pa.StringArray
) -> pa.Array:
    return pa.array(logistic((_features(panel, texts) * weights).sum(axis=1)))
