"""Queries that run the corpus operators with production settings on the full tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    floor,
    length,
    octet_length,
    substring_index,
    transform,
    zeroifnull,
)

from tillhouse.llm.corpus import held_out, read_table, resolve_tokenizer_path
from tillhouse.llm.language import fit_language_model, predict_language
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.near_duplicates import MinHash, near_duplicate_groups
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.sentence_pieces import SentencePieceTokenizer
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.llm.toxicity import fit_toxicity_model, toxicity_score
from tillhouse.llm.vector_search import (
    build_approximation_file,
    is_finite,
    top_inner_products,
)
from tillhouse.scratch import create_scratch_dir

TOXICITY_THRESHOLD = 0.5
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def exact_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for every hundredth embedding, in 10-bit fixed point."""
    fixed_point = transform(
        "embedding", lambda value: floor(value.cast("double") * 1024)
    )
    vectors = read_table(spark, folder, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = vectors.select("vec_id", fixed_point.alias("embedding"))
    return top_inner_products(
        build_approximation_file(vectors), vectors.filter(col("vec_id") % 100 == 0), k
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and removed line numbers."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def sharding(spark: SparkSession, folder: str, max_bytes: int = 16 << 20) -> DataFrame:
    """Write documents to shards of at most ``max_bytes`` of text, then read back each document's shard assignment."""
    sharded = assign_shards(read_table(spark, folder, "documents"), max_bytes)
    path = f"{create_scratch_dir(spark, 'shards')}/documents"
    write_shards(sharded, path)
    stored = spark.read.schema(sharded.schema).parquet(path)
    size = zeroifnull(octet_length("text")).cast("long")
    depth = length(substring_index("shard", "-", 1)) - 1
    return stored.select("doc_id", "shard", depth.alias("depth"), size.alias("n_bytes"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out fold's labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~held_out())
    )
    score = toxicity_score(model, col("text"))
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packing(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    pieces = pack_documents(
        read_table(spark, folder, "documents"), tokenizer_path, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    prediction = predict_language(
        spark, fit_language_model(documents.filter(~held_out())), col("text")
    )
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    tokenizer = SentencePieceTokenizer(
        spark, resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_folder)
    )
    return tokenizer.tokenize(read_table(spark, folder, "documents")).withColumn(
        "n_tokens", array_size("ids")
    )
