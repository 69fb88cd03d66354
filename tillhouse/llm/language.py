"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.batches import (
    Batches,
    broadcast,
    buffers,
    map_batches,
    map_texts,
    sizes_to_offsets,
    iter_text_slices,
)
from tillhouse.llm.words import normalize_texts
from tillhouse.scratch import materialize_as_table

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26
MAX_BUFFERED_LANGUAGES = 32
SLICE_BYTES = 1 << 18

_DOCUMENT_COUNT_BUCKET = 0
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class NGramConfig(NamedTuple):
    """Settings for hashing 1- to ``longest``-character n-grams of padded lowercase words into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18


class LanguageModel(NamedTuple):
    """Per-language log priors and ``log_likelihoods[language, bucket]``. Bucket 0 is a sentinel for no n-gram."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    ngrams: NGramConfig


def fit_language_model(
    examples: DataFrame,
    ngrams: NGramConfig = NGramConfig(),
    smoothing: float = 0.1,
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit the model from per-language n-gram counts over all examples, without truncating texts.

    Tasks shuffle counts rather than text, so a dominant language does not become a hot key. Rows with a null text or
    language are dropped, duplicates are counted each time, and empty input gives a model with no languages. Raises
    ``ValueError`` if languages times buckets exceeds ``MAX_MODEL_CELLS``, which bounds what is collected and broadcast.
    """
    training_df = examples.select(
        col(language_column).cast("string"), col(text_column).cast("string")
    )
    training_df = training_df.toDF("language", "text").dropna()
    partial_counts = map_batches(
        training_df,
        partial(_count_ngrams, ngrams),
        "language string, bucket long, n long",
    )
    totals = materialize_as_table(
        partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    )
    if (
        totals.filter(col("bucket") == _DOCUMENT_COUNT_BUCKET).count() << ngrams.bits
        > MAX_MODEL_CELLS
    ):
        raise ValueError("Too many languages for this many buckets; use fewer bits")

    cells = totals.toArrow()
    languages = sorted(cells["language"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << ngrams.bits), np.float32)
    language_indices = pc.index_in(
        cells["language"], pa.array(languages, cells["language"].type)
    ).to_numpy()
    counts[language_indices, cells["bucket"].to_numpy()] = cells["n"].to_numpy()
    log_priors = np.log(
        counts[:, _DOCUMENT_COUNT_BUCKET] / counts[:, _DOCUMENT_COUNT_BUCKET].sum()
    )
    counts[:, _DOCUMENT_COUNT_BUCKET] = 0
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + np.float32(smoothing)
    counts[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    return LanguageModel(tuple(languages), log_priors, counts, ngrams)


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column, min_familiar: float = 0.0
) -> Column:
    """Return a struct of the full text's most likely ``language`` and its posterior probability, ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the language that sorts first. Each prediction depends only on that row's text.

    The posterior only compares the model's languages, so it is near 1 even for text in an unsupported language. A text
    is therefore also ``und`` if the fraction of its longer n-grams that are common in the predicted language is below
    ``min_familiar``.
    """
    load_model = broadcast(spark, model)
    result_type = "language string, score double"
    return map_texts(
        text,
        lambda: partial(_predict, load_model(), min_familiar),
        result_type,
        SLICE_BYTES,
    )


def _hash_ngrams(
    texts: pa.StringArray, ngrams: NGramConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse count matrix as the bucket for each n-gram length and position, plus each text's start offset."""
    padded = pc.binary_join_element_wise("", normalize_texts(texts), "", " ")
    concatenated = buffers(padded)[0].tobytes().decode() + " " * ngrams.longest
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    size = len(code_points) - ngrams.longest
    buckets = np.empty((ngrams.longest, size), np.intp)
    hashes = np.ones(size, np.uint32)
    for offset in range(ngrams.longest):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[offset : offset + size]
        ) * _GOLDEN_RATIO
        if offset < 2:
            is_valid = in_word[:size] | in_word[offset : offset + size]
        else:
            is_valid = np.logical_and.reduce(
                [in_word[i : i + size] for i in range(1, offset)]
            )
        buckets[offset] = (hashes >> (32 - ngrams.bits)) * is_valid
    return buckets, sizes_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]


def _count_ngrams(ngrams: NGramConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts by language and bucket. Bucket 0 is reserved for the document count."""
    buffered_counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            if (
                language not in buffered_counts
                and len(buffered_counts) == MAX_BUFFERED_LANGUAGES
            ):
                yield _counts_to_batch(*buffered_counts.popitem())
            counts = buffered_counts.setdefault(
                language, np.zeros(1 << ngrams.bits, np.int64)
            )
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language)), SLICE_BYTES
            ):
                slice_counts = np.bincount(
                    _hash_ngrams(texts, ngrams)[0].ravel(), minlength=len(counts)
                )
                slice_counts[_DOCUMENT_COUNT_BUCKET] = len(texts)
                counts += slice_counts
    for language, counts in buffered_counts.items():
        yield _counts_to_batch(language, counts)


def _counts_to_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "language": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "n": counts[buckets],
        }
    )


def _known_ngram_ratios(
    model: LanguageModel,
    predictions: np.ndarray,
    buckets: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Return each text's fraction of n-grams (two longest sizes) more likely than chance in its predicted language."""
    row_offsets = np.repeat(
        predictions << model.ngrams.bits, np.diff(starts, append=buckets.shape[1])
    )
    weights = model.log_likelihoods.take(row_offsets + buckets[-2:])
    # Buckets not observed in any language have weight 0.
    is_known = (weights < 0) & (weights > np.float32(-model.ngrams.bits * np.log(2)))
    num_known, total = (
        np.add.reduceat(mask, starts, axis=1).sum(axis=0)
        for mask in (is_known, buckets[-2:] > 0)
    )
    return num_known / np.maximum(total, 1)


def _predict(
    model: LanguageModel, min_familiar: float, texts: pa.StringArray
) -> pa.StructArray:
    predictions = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    if model.languages:
        buckets, starts = _hash_ngrams(texts, model.ngrams)
        log_likelihoods = [
            np.add.reduceat(weights.take(buckets).sum(axis=0), starts, dtype=np.float64)
            for weights in model.log_likelihoods
        ]
        log_joint = np.transpose(log_likelihoods) + model.log_priors
        is_identified = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if min_familiar:
            is_identified = is_identified & (
                _known_ngram_ratios(model, log_joint.argmax(axis=1), buckets, starts)
                >= min_familiar
            )
        predictions = np.where(is_identified, log_joint.argmax(axis=1), predictions)
        score = is_identified / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    language = pa.array([*model.languages, UNDETERMINED]).take(predictions)
    return pa.StructArray.from_arrays(
        [language, pa.array(score)], ["language", "score"]
    )
