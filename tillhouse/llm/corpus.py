"""Helpers for reading corpus tables, selecting the held-out fold and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% held-out fold, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
