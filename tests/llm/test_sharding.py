"""Test that shards respect the size limit and only oversized buckets are split."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import octet_length, xxhash64

from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tillhouse.llm.sharding import assign_shards, write_shards


def split_recursively(rows, max_bytes, prefix=""):
    if sum(size for _, size, _ in rows) <= max_bytes or len(rows) == 1:
        return [(doc_id, f"h{prefix}") for doc_id, _, _ in rows]
    buckets = {bit: [row for row in rows if row[2][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit, bucket in buckets.items()
        for row in split_recursively(bucket, max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize(
    ("limit", "broadcast_buckets"), [(10**9, 10), (5000, 0), (150, 10**6)]
)
def test_shard_assignment_matches_recursive_split(
    spark, as_if_large, limit, broadcast_buckets
):
    rng = random.Random(1)
    docs_df = documents(
        spark, [*("é" * rng.randint(0, 70) for _ in range(600)), *EDGE_CASE_TEXTS]
    )
    doc_metadata = docs_df.select(
        "doc_id", octet_length("text"), xxhash64("doc_id")
    ).collect()
    rows = [
        (doc_id, size or 0, format(id_hash % 2**64, "064b"))
        for doc_id, size, id_hash in doc_metadata
    ]
    sharded_df = assign_shards(docs_df, limit, broadcast_buckets=broadcast_buckets)
    assert_rows(sharded_df.select("doc_id", "shard"), split_recursively(rows, limit))


def test_skewed_keys_split_into_shards_within_size_limit(spark, as_if_large, tmp_path):
    rng = random.Random(2)
    texts = [
        *("x" * rng.randint(0, 130) for _ in range(40)),
        *["copy" * 5] * 40,
        None,
        "y" * 100_000,
    ]
    docs_df = documents(
        spark,
        texts,
        [7] * 40 + [None] * 42,
        hash=texts,
        size=texts,
        row=texts,
        shard=texts,
    )
    write_shards(assign_shards(docs_df, 200), str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written_df.drop("shard")) == collect_rows(docs_df.drop("shard"))
    sizes_by_shard = defaultdict(list)
    for row in written_df.collect():
        sizes_by_shard[row.shard].append(len(row.text or ""))
    assert all(
        sum(sizes) <= 200 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard) < 35


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    assert_rows(assign_shards(documents(spark, []), 10), [])
    assign_shards(documents(spark, ["a", "b"]), 1).explain()
    assert "Python" not in capsys.readouterr().out
