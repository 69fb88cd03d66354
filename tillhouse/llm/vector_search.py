"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each vector component is quantized to a one-byte grid cell index. Scanning the cells bounds every score from above and
below. Exact vectors are then scored in descending order of upper bound, until no remaining vector can reach the k-th
best score. The distance here is the negated inner product, so its lower bound is the score's upper bound.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillhouse.llm.batches import Batches, binary_as_rows, rows_as_binary
from tillhouse.operators.ranking import top_n_per_group

BLOCK_COMPONENTS = 1 << 20
QUERIES_PER_SCAN = 128
ROUNDING_TOLERANCE = 1e-9


class QuantizationGrid(NamedTuple):
    """A uniform grid. In dimension ``d``, cell ``c`` starts at ``low[d] + c * width[d]`` and spans ``width[d]``."""

    low: np.ndarray
    width: np.ndarray
    cells: int


class ApproximationFile(NamedTuple):
    """An index of ``size`` rows (``id``, ``cells``, ``vector``) and their grid. Persist the rows to reuse them."""

    rows: DataFrame
    grid: QuantizationGrid
    size: int


def build_approximation_file(
    vectors_df: DataFrame,
    bits: int = 8,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ApproximationFile:
    """Quantize vectors on a grid of ``2 ** bits`` equal-width cells covering each dimension's range.

    Rows are dropped if the integer id or the vector is null, or if any component is null or non-finite. Shorter
    vectors, including empty ones, are treated as zero-padded. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell takes 1 to 8 bits")
    valid_df = _filter_valid_vectors(vectors_df, id_column, vector_column)
    components_df = valid_df.select(posexplode("vector").alias("dimension", "value"))
    ranges = (
        components_df.groupBy("dimension").agg(F.min("value"), F.max("value")).collect()
    )
    _, low, high = np.array(sorted(ranges) or [(0, 0, 0)], np.float64).T
    low = np.minimum(low, 0)
    high = np.maximum(high, 0)
    grid = QuantizationGrid(low, (high - low) / 2**bits, 2**bits)
    schema = f"id long, vector {valid_df.schema['vector'].dataType.simpleString()}, cells binary"
    return ApproximationFile(
        valid_df.mapInArrow(partial(_quantize_batches, grid), schema),
        grid,
        valid_df.count(),
    )


def top_inner_products(
    index: ApproximationFile,
    queries_df: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, ``rank``, the id column and ``score``.

    Both sides are partitioned into blocks of about ``block_components`` components, and each pair of blocks is searched
    in its own group, so neither side is broadcast and duplicate vectors do not cause skew. Integer vectors give exact
    long scores. Ties are broken by the lower id. Queries are filtered as in ``build_approximation_file``. Duplicate ids
    on either side count once, with their best score. The result is empty if either side is empty.
    """
    queries_df = _filter_valid_vectors(queries_df, id_column, vector_column)
    block_rows = max(k, block_components // len(index.grid.low))
    num_blocks, num_query_blocks = (
        max(1, math.ceil(size / block_rows))
        for size in (index.size, queries_df.count())
    )
    vector_groups = _replicate_to_blocks(
        index.rows, "block", num_blocks, "query_block", num_query_blocks
    )
    query_groups = _replicate_to_blocks(
        queries_df, "query_block", num_query_blocks, "block", num_blocks
    )
    is_integral = all(
        dict(df.dtypes)["vector"] == "array<bigint>" for df in (index.rows, queries_df)
    )
    grid = index.grid
    score_type = np.int64 if is_integral else np.float64

    def search(block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(grid, k, skip_own_id, score_type, block, query_block)

    schema = f"query_id long, id long, score {'long' if is_integral else 'double'}"
    candidates_df = vector_groups.cogroup(query_groups).applyInArrow(search, schema)
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), "id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", col("id").alias(id_column), "score")


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are non-null and finite."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < math.inf), lit(False)
    )


def scan_with_early_stopping(
    query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Score vectors in descending order of upper bound, in pages that double in size.

    Return the top ids, their scores and the number of vectors read. A bound of negative infinity excludes a vector.
    """
    bounds = bounds.copy()
    top_ids = ids[:0]
    top_scores = query[:0]
    num_read = 0
    unread = np.flatnonzero(bounds > -np.inf)
    while len(unread):
        page_size = min(max(k, num_read), len(unread))
        page = unread[np.argpartition(bounds[unread], -page_size)[-page_size:]]
        bounds[page], num_read = -np.inf, num_read + page_size
        scored_ids = np.append(top_ids, ids[page])
        scores = np.append(top_scores, (vectors[page] * query).sum(axis=1))
        order = np.lexsort((scored_ids, -scores))
        order = order[np.sort(np.unique(scored_ids[order], return_index=True)[1])[:k]]
        top_ids = scored_ids[order]
        top_scores = scores[order]
        unread = unread[
            (
                bounds[unread] >= top_scores[-1]
                if len(order) == k
                else bounds[unread] > -np.inf
            )
        ]
    return top_ids, top_scores, num_read


def compute_upper_bounds(
    grid: QuantizationGrid, cells: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Bound each query-vector score by the highest-scoring corner of the vector's cell, plus a rounding tolerance."""
    corner_scores = queries @ grid.low + np.maximum(queries, 0) @ grid.width
    tolerance = ROUNDING_TOLERANCE * (np.abs(queries) @ (grid.width * grid.cells))
    return (queries * grid.width) @ cells.T + (corner_scores + tolerance)[:, None]


def assign_cells(grid: QuantizationGrid, vectors: np.ndarray) -> np.ndarray:
    """Return the grid cell index of each vector component."""
    scaled = (vectors - grid.low) / np.where(grid.width > 0, grid.width, 1)
    return scaled.clip(0, grid.cells - 1).astype(np.uint8)


def _filter_valid_vectors(
    vectors_df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors_df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    wide_type = (
        "array<long>" if dict(df.dtypes)["vector"].endswith("int>") else "array<double>"
    )
    return df.filter(col("id").isNotNull() & is_finite(col("vector"))).select(
        "id", col("vector").cast(wide_type)
    )


def _replicate_to_blocks(
    df: DataFrame,
    block_column: str,
    num_blocks: int,
    other_column: str,
    num_other_blocks: int,
):
    """Hash-partition distinct rows into blocks by id, and replicate them for every block of the other side."""
    df = df.distinct().withColumn(
        block_column, pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    replicated_df = df.withColumn(
        other_column, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )
    return replicated_df.groupBy("block", "query_block")


def _to_matrix(vectors: pa.ListArray, dimensions: int, dtype: type) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond the grid would be multiplied by zero, so are truncated."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _quantize_batches(
    grid: QuantizationGrid, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = assign_cells(
            grid, _to_matrix(batch["vector"], len(grid.low), np.float64)
        )
        yield batch.append_column("cells", rows_as_binary(cells))


def _search_block(
    grid: QuantizationGrid,
    k: int,
    skip_own_id: bool,
    score_type: type,
    block: pa.Table,
    query_block: pa.Table,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type))]
    if len(block) and len(query_block):
        ids = block["id"].to_numpy()
        query_ids = query_block["id"].to_numpy()
        cells = binary_as_rows(block["cells"].combine_chunks()).astype(np.float64)
        vectors = _to_matrix(
            block["vector"].combine_chunks(), len(grid.low), score_type
        )
        queries = _to_matrix(
            query_block["vector"].combine_chunks(), len(grid.low), score_type
        )
        max_abs = np.abs(vectors, dtype=float).max(axis=0)
        if (
            score_type is np.int64
            and (np.abs(queries, dtype=float) @ max_abs).max() >= 2**63
        ):
            raise OverflowError(
                "Scores of these integer vectors may not fit a long; search them as doubles"
            )
        batch_size = max(1, min(QUERIES_PER_SCAN, 4 * BLOCK_COMPONENTS // len(ids)))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            for query_id, query, bounds in zip(
                query_ids[batch],
                queries[batch],
                compute_upper_bounds(grid, cells, queries[batch]),
            ):
                if skip_own_id:
                    bounds[ids == query_id] = -np.inf
                top_ids, scores, _ = scan_with_early_stopping(
                    query, bounds, ids, vectors, k
                )
                results.append((np.full(len(top_ids), query_id), top_ids, scores))
    table = pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "id", "score"],
    )
    deduplicated = table.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    return deduplicated.rename_columns({"score_max": "score"})
