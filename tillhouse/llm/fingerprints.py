"""Document fingerprinting with improved consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

A text is a bag of terms weighted by term frequency. For each sample, every term draws ``r`` and ``c`` from Gamma(2, 1)
and ``beta`` uniformly, seeded by the term and the sample. With ``t = floor(ln(weight) / r + beta)``, the term that
minimizes ``a = c / exp(r * (t - beta + 1))`` is selected. Two texts select the same term and ``t`` with probability
``sum(min(weights)) / sum(max(weights))``, their generalised Jaccard similarity. Since ``a`` depends only on the term
and ``t``, a hash of the minimum ``a`` represents both.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    lpad,
    pmod,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

NUM_SAMPLES = 64
DIGITS_PER_SAMPLE = 4
PRUNING_THRESHOLD = 20.0

# Samples per aggregate row. With many more, the generated code is too large for the JVM to compile.
_PER_ROW = 8


def fingerprint_texts(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = NUM_SAMPLES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``keys`` and ``fingerprint``, a string of four hex digits per sample.

    The full text is lowercased and split on ASCII whitespace, without truncation. Terms are counted within each row and
    sampled map-side, so only the minima are shuffled. Null, empty and blank texts share one fingerprint. Rows are
    deduplicated on keys and text, and null keys are treated like any other value. Other columns are ignored, and empty
    input gives an empty result.
    """
    if num_samples < 1 or num_samples % _PER_ROW:
        raise ValueError(
            f"The number of samples must be a positive multiple of {_PER_ROW}"
        )
    text = coalesce(col(text_column).cast("string"), lit(""))
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = documents.select(*keys, xxhash64(text), _sorted_term_hashes(text)).toDF(
        *key_aliases, "text_hash", "terms"
    )
    # Use a sentinel term for texts that have no terms.
    terms = texts.withColumn(
        "terms", when(size("terms") > 0, col("terms")).otherwise(array(lit(0)))
    )
    terms = terms.withColumn("total", size("terms"))
    terms = terms.select(
        *key_aliases, "text_hash", "total", inline(_count_terms(col("terms")))
    )
    sample_minima = (
        F.min(when(col("sample") % _PER_ROW == i, col("a"))) for i in range(_PER_ROW)
    )
    parts = _generate_sample_candidates(terms, num_samples).groupBy(
        *key_aliases, "text_hash", expr(f"sample div {_PER_ROW}").alias("part")
    )
    parts = parts.agg(concat(*map(_hash_to_hex, sample_minima)).alias("digits"))
    ordered_digits = sort_array(collect_list(struct("part", "digits")))["digits"]
    fingerprints = parts.groupBy(*key_aliases, "text_hash").agg(
        array_join(ordered_digits, "")
    )
    return fingerprints.drop("text_hash").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = sequence(lit(1), length(left), lit(DIGITS_PER_SAMPLE))
    left, right, width = (
        left.cast("binary"),
        right.cast("binary"),
        lit(DIGITS_PER_SAMPLE),
    )
    matches = F.filter(
        starts,
        lambda start: substring(left, start, width) == substring(right, start, width),
    )
    return when(right.isNotNull(), size(matches) / size(starts))


def _hash_to_hex(winner: Column) -> Column:
    return lpad(
        F.hex(pmod(F.hash(winner), lit(16**DIGITS_PER_SAMPLE))), DIGITS_PER_SAMPLE, "0"
    )


def _sorted_term_hashes(text: Column) -> Column:
    """Return the sorted hashes of a text's terms. Splitting on a single character avoids a regular expression."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\x0b\f\r", lower(text)
    )
    return sort_array(
        transform(array_remove(split(normalized, " "), ""), lambda word: xxhash64(word))
    )


def _count_terms(terms: Column) -> Column:
    """Run-length encode a sorted array into structs of each distinct ``term`` and its count, ``weight``."""
    ends = F.filter(
        sequence(lit(1), size(terms)),
        lambda end: ~get(terms, end).eqNullSafe(terms[end - 1]),
    )

    def encode_runs(ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            weight = end - zeroifnull(get(ends, index - 1))
            return struct(
                terms[end - 1].alias("term"), weight.cast("double").alias("weight")
            )

        return transform(ends, encode_run)

    return transform(array(ends), encode_runs)[0]


def _generate_sample_candidates(terms: DataFrame, num_samples: int) -> DataFrame:
    """Return one row per candidate term and ``sample``, with its ``a`` value.

    One hash provides four uniform values: ``r = -ln(u1 * u2)``, ``beta = -ln(u2) / r`` and ``c = -ln(u3 * u4)``. Then
    ``a = c * u1 * (u1 * u2) ** t``, where ``t`` is the smallest exponent that brings the factor after ``c`` below
    ``1 / weight``, so small exponents need no logarithm. The minimum ``a`` is exponentially distributed with the text's
    total weight as its rate. It exceeds ``PRUNING_THRESHOLD`` times its mean in 2 per billion samples, so draws
    guaranteed to exceed that bound are pruned early.
    """
    draws = terms.withColumn("sample", explode(sequence(lit(0), lit(num_samples - 1))))
    draws = draws.withColumn("bits", xxhash64(col("term").bitwiseXOR(col("sample"))))
    u1 = _uniform_from_bits(36, 28)
    u2 = _uniform_from_bits(24, 12)
    u3 = _uniform_from_bits(12, 12)
    u4 = _uniform_from_bits(0, 12)
    weight, step = col("weight"), u1 * u2
    t = floor(log(u2 / weight) / log(step))
    factor = (
        when(u1 * weight < 1, u1)
        .when(u1 * step * weight < 1, u1 * step)
        .when(u1 * step * step * weight < 1, u1 * step * step)
        .otherwise(u1 * F.pow(step, t))
    )
    candidates = draws.filter((1 - u3 * u4) * factor * col("total") < PRUNING_THRESHOLD)
    return candidates.withColumn("a", (-log(u3 * u4) * factor).cast("float"))


def _uniform_from_bits(shift: int, width: int) -> Column:
    """Derive a uniform value in the open interval (0, 1) from ``width`` bits of the ``bits`` column."""
    return (
        shiftrightunsigned("bits", shift).bitwiseAND((1 << width) - 1).cast("double")
        + 0.5
    ) * 2.0**-width
