"""Test near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
)
from tillhouse.llm import linking
from tillhouse.llm.components import connected_components
from tillhouse.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)


def shingles(text, size=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def test_groups_match_brute_force_with_chains_hot_buckets_and_edge_cases(spark):
    rng = random.Random(1)
    chain = [generate_text(rng, 100)]
    passage = generate_text(rng, 80)
    cluster_text = generate_text(rng, 120)
    while len(chain) < 8:
        chain.append(replace_random_words(rng, chain[-1], 2))
    at_threshold = generate_text(rng, 13)
    long_text = generate_text(rng, 40_000)
    texts = [
        *chain,
        *(f"{passage} {generate_text(rng, rng.randint(6, 14))}" for _ in range(40)),
        *(
            replace_random_words(rng, cluster_text, rng.randint(0, 3))
            for _ in range(60)
        ),
        *(at_threshold.rsplit(" ", num_dropped)[0] for num_dropped in (0, 2, 4)),
        *(
            long_text,
            replace_random_words(rng, long_text, 300),
            "two words",
            cluster_text.upper(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
    ]
    rng.shuffle(texts)
    shingle_sets = [shingles(text) for text in texts]

    def is_near_duplicate(left_id, right_id):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        return overlap > 0 and 100 * overlap >= 80 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        )

    components = brute_force_components(range(len(texts)), is_near_duplicate)
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=4), tile_nodes=8
    )
    assert_rows(
        groups_df,
        [
            (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
            for doc_id, root in components.items()
        ],
    )


def test_keeps_one_row_per_group_regardless_of_extra_columns(spark):
    text = generate_text(random.Random(2), 50)
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (-3, "other", None),
        (9, text, "b"),
        (None, text, "c"),
        (4, None, "d"),
    ]
    ids, texts, tags = zip(*rows)
    deduped_df = drop_near_duplicates(
        documents(spark, texts, ids, origin=tags, row=tags, **{"kept.too": tags})
    )
    assert_rows(
        deduped_df,
        [
            (doc_id, text, tag, tag, tag)
            for doc_id, text, tag in rows[1:]
            if doc_id != 9
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])


def test_minhash_signatures_estimate_jaccard_similarity():
    rng = random.Random(3)
    minhash = MinHash(shingle_words=4, bands=400)
    text = generate_text(rng, 300)
    pair = [text, replace_random_words(rng, text, 15)]
    left_signature, right_signature = minhash.signatures(
        minhash.prepare(pa.array(pair))
    )
    left, right = map(shingles, pair)
    assert (left_signature == right_signature).mean() == pytest.approx(
        len(left & right) / len(left | right), abs=0.03
    )


def test_components_span_partitions_for_chain_and_star_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *(sorted(pair)[::-1] for pair in zip(chain, chain[1:])),
        *([999, leaf] for leaf in range(500, 700)),
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges * 2, 2 * len(edges)), "node long, component long"
    )
    expected = [
        *((node, -200) for node in range(-199, 200)),
        *((node, 500) for node in [*range(501, 700), 999]),
    ]
    assert_rows(
        connected_components(edges_df, 2 * len(edges), links_per_task=300), expected
    )


def test_small_graph_is_partitioned_across_all_cores(spark):
    edges_df = spark.range(1, 2000, numPartitions=1).selectExpr(
        "id AS node", "id div 50 AS component"
    )
    components_df = connected_components(edges_df, 1999)
    assert_rows(components_df, [(node, 0) for node in range(1, 2000)])
    assert len(components_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_skips_pairwise_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    rng = random.Random(5)
    tile_row_counts = []
    original_remaining_tiles = linking._remaining_tiles
    passage = generate_text(rng, 70)
    texts = [f"{passage} {generate_text(rng, 30)}" for _ in range(2000)]
    texts += [replace_random_words(rng, text, 2) for text in texts[1000:1010]]

    def remaining_tiles_spy(*args):
        tile_row_counts.append(original_remaining_tiles(*args).count())
        return original_remaining_tiles(*args)

    monkeypatch.setattr(linking, "_remaining_tiles", remaining_tiles_spy)
    duplicates_df = near_duplicate_groups(
        documents(spark, texts), tile_nodes=16
    ).filter("NOT kept")
    assert_rows(
        duplicates_df.select("doc_id", "component_id"),
        [(2000 + i, 1000 + i) for i in range(10)],
    )
    # Only buckets below the hot-bucket threshold are still compared, regardless of the number of documents.
    assert tile_row_counts[0] < MinHash().bands * linking.HOT_BUCKET_SLICES**2 * 16


def test_hot_bucket_with_one_outlier_uses_small_tiles_and_linear_work(spark):
    size = 20_000
    members_df = spark.range(size).selectExpr(
        "id AS node", "1 AS bucket", "0 AS band", "least(id, 1) AS component"
    )
    members_df = members_df.withColumn("size", lit(size))
    tile_sizes_df = (
        linking._remaining_tiles(
            members_df, linking._find_unresolved_buckets(members_df, 100)[0], 100
        )
        .groupBy("tile")
        .count()
    )
    total_rows, max_tile_rows = tile_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows < 1.1 * size
    assert max_tile_rows < 200
