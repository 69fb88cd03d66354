"""Test LSH bucket collisions against a brute-force comparison of all sketch bands."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tillhouse.llm.batches import rows_as_binary
from tillhouse.llm.buckets import find_bucket_collisions


def make_nodes_df(spark, sketches, node_ids):
    columns = {
        "node": pa.array(node_ids, pa.int64()),
        "sketch": rows_as_binary(sketches),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


@pytest.mark.parametrize("band_bytes, hot_rows", [(4, 50), (11, 1000)])
def test_buckets_include_members_from_all_partitions(spark, band_bytes, hot_rows):
    rng = np.random.default_rng(1)
    node_ids = range(-150, 150)
    values = rng.integers(0, 256, (500, band_bytes), np.uint8)
    values[:100, :-1] = 0
    sketches = values[rng.integers(0, len(values), (len(node_ids), 3))]
    sketches[::3, 1] = 0
    buckets = defaultdict(list)
    for node_id, sketch in zip(node_ids, sketches):
        for band, value in enumerate(sketch):
            buckets[band, value.tobytes()].append(node_id)
    collisions = [
        (band, members) for (band, _), members in buckets.items() if len(members) > 1
    ]

    nodes_df = make_nodes_df(spark, sketches.reshape(len(node_ids), -1), node_ids)
    result_df = find_bucket_collisions(
        nodes_df, 3, band_bytes, buckets_per_share=40, hot_rows=hot_rows
    )
    expected = [
        (node_id, band, len(members), min(members))
        for band, members in collisions
        for node_id in members
    ]
    assert_rows(result_df.select("node", "band", "size", "pivot"), expected)
    assert result_df.select("bucket").distinct().count() == len(collisions)


def test_preserves_node_ids_across_full_int64_range(spark):
    node_ids = [-(2**63), -1, 0, 255, 256, 2**16, 2**32, 2**63 - 1]
    sketches = np.array([[0, i // 2] for i in range(len(node_ids))], np.uint8)
    expected = [(node_id, 0, len(node_ids), node_ids[0]) for node_id in node_ids]
    expected += [
        (node_id, 1, 2, node_ids[i // 2 * 2]) for i, node_id in enumerate(node_ids)
    ]
    for num_partitions in (1, 3):
        nodes_df = make_nodes_df(spark, sketches, node_ids).repartitionByRange(
            num_partitions, "node"
        )
        assert_rows(
            find_bucket_collisions(nodes_df, 2, 1).select(
                "node", "band", "size", "pivot"
            ),
            expected,
        )


@pytest.mark.parametrize("size", [0, 1])
def test_node_does_not_collide_with_itself_across_bands(spark, size):
    assert_rows(
        find_bucket_collisions(
            make_nodes_df(spark, np.zeros((size, 8), np.uint8), range(size)), 2, 4
        ),
        [],
    )
