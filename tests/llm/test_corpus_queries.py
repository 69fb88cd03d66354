"""Test the corpus queries against their reference SQL, and the pipeline stage by stage."""

import random

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparing import assert_rows
from tests.llm.texts import documents, replace_random_words, generate_text
from tests.test_executor_loss import losing_shuffle_output
from tillhouse.catalog import get_reference_sql
from tillhouse.llm import queries
from tillhouse.scratch import materialize_as_table


@pytest.mark.parametrize(
    "query", [queries.exact_top_k, queries.near_dedup], ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_despite_shuffle_output_loss(
    spark, data_dir, query
):
    sf_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sf_dir / table}.parquet'"
            )
        expected = connection.execute(get_reference_sql(query)).fetchall()
    with losing_shuffle_output(spark):
        assert_rows(query(spark, str(sf_dir)), expected)


def write_corpus(spark, sf_dir, texts, ids, labels):
    columns = {
        "lang": pa.array(
            [None if i % 9 == 0 else "north" for i in range(len(texts))], pa.string()
        ),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
        **dict.fromkeys(["score", "row", "removed_lines"], pa.array(ids, pa.int64())),
    }
    documents(spark, texts, ids, **columns).write.parquet(
        str(sf_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(sf_dir / "labels.parquet")
    )
    return spark.read.parquet(str(sf_dir / "documents.parquet"))


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean = [generate_text(rng, 60) for _ in range(99)] + [generate_text(rng, 30_000)]
    # The toxic text is synthetic test data.
    toxic = [f"{generate_text(rng, 60)} stupid idiot" for _ in range(20)]
    without_letters = [None, "", "123 456"]
    with_duplicate_lines = [clean[0], f"{clean[1]}\n{generate_text(rng, 9)}"]
    rewrapped = clean[2].replace(" ", "\n", 30)
    texts = [
        *clean,
        *toxic,
        *without_letters,
        *with_duplicate_lines,
        rewrapped,
        clean[3],
        generate_text(rng, 20),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(0, 120, 2)]
    docs = write_corpus(spark, tmp_path, texts, [*range(126), 3, None], labels)

    remaining_ids = {*range(126), None}
    expected_dtypes = docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 120), range(120, 123), [123], [125]]
    ):
        docs = materialize_as_table(stage(spark, docs, str(tmp_path)))
        remaining_ids -= set(dropped_ids)
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    unique_line = with_duplicate_lines[1].split("\n")[1]
    assert_rows(
        docs.filter("doc_id = 124").select("text", "n_chars"),
        [(unique_line, len(unique_line))],
    )
    assert_rows(
        corpus_pipeline.pack(spark, docs, str(tmp_path))
        .filter("start = 0")
        .select("doc_id"),
        zip(remaining_ids),
    )


def test_near_duplicate_with_edits_in_every_line_is_fully_removed(spark, tmp_path):
    rng = random.Random(2)
    originals = [
        [generate_text(rng, rng.choice([20, 40, 100])) for _ in range(6)]
        for _ in range(20)
    ]
    # Synthetic near-duplicates with 5% or 10% of the words in each line replaced.
    near_duplicates = [
        [
            replace_random_words(rng, line, len(line.split()) // rng.choice([10, 20]))
            for line in lines
        ]
        for lines in originals
    ]
    texts = ["\n".join(lines) for lines in originals + near_duplicates]
    docs = write_corpus(spark, tmp_path, texts, range(len(texts)), [])
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_copies,
    ):
        docs = materialize_as_table(stage(spark, docs, str(tmp_path)))
    assert_rows(docs.select("doc_id", "text"), list(enumerate(texts[:20])))


def test_drops_texts_in_unknown_languages(spark, tmp_path):
    rng = random.Random(3)
    known = [generate_text(rng, rng.randint(3, 60)) for _ in range(100)]
    # The sentences and noise are synthetic test data.
    unknown = [
        "Сегодня хорошая погода",
        "今天天气很好",
        "Tänään on kaunis päivä",
        "asdfgh qwerty zxcvb",
        "9f3ac0de 77b1e4",
    ]
    docs = documents(
        spark, known + unknown, lang=["north"] * len(known) + [None] * len(unknown)
    )
    assert_rows(
        corpus_pipeline.drop_unknown_languages(spark, docs, str(tmp_path)).select(
            "text"
        ),
        zip(known),
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
