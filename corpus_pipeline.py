"""From raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, size, struct, when

from tillhouse.llm.corpus import held_out, read_table, resolve_tokenizer_path
from tillhouse.llm.language import fit_language_model, predict_language
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, TOXICITY_THRESHOLD
from tillhouse.llm.toxicity import fit_toxicity_model, toxicity_score
from tillhouse.scratch import materialize_as_table
from tillhouse.session import build_session

MIN_LANGUAGE_SCORE = 0.5
# About 90% of n-grams are known for prose in a trained language, versus under 10% for unrelated languages and noise.
MIN_KNOWN_NGRAM_RATIO = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are more likely toxic than not. Rows are scored independently; null text is treated as empty."""
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return docs.filter(toxicity_score(model, col("text")) < TOXICITY_THRESHOLD)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or cannot be confidently assigned to a corpus language.

    Rows are scored independently, and the nullable ``lang`` column is left unchanged. If there are no language labels
    to train on, every row whose text contains a letter is kept.
    """
    model = fit_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = predict_language(spark, model, col("text"), MIN_KNOWN_NGRAM_RATIO)
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines with ``dedup_lines``, recompute ``n_chars``, and drop rows that become blank.

    Rows with no lines removed pass through unchanged, even if their text is null or empty.
    """
    deduped_df = dedup_lines(
        docs.select(
            "doc_id", "text", struct(col("*")).withField("text", lit("")).alias("row")
        )
    )
    is_unchanged = size("removed_lines") == 0
    length = when(is_unchanged, col("row.n_chars")).otherwise(F.length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", length)
    return (
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group (0.8 Jaccard similarity on five-word shingles).

    Rows with no words or a null ID are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return the pieces with token IDs. Null text is treated as empty."""
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
