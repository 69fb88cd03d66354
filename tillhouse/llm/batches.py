"""Arrow batch utilities for Spark tasks: size-bounded slicing, group-aligned rebatching and zero-copy buffer views."""

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

Batches = Iterable[pa.RecordBatch]
Kernel = Callable[[pa.Array], pa.Array]
Model = TypeVar("Model")


def as_strings(texts: pa.Array) -> pa.StringArray:
    """Cast to a string array, replacing nulls with empty strings."""
    return pc.fill_null(texts.cast(pa.string()), "")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array, which must have no nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray | pa.Buffer | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a data buffer and offsets."""
    array_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, array_buffers)


def rows_as_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Encode each matrix row as one binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return from_buffers(matrix.tobytes(), offsets, pa.binary())


def binary_as_rows(values: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a byte matrix."""
    return buffers(values.cast(pa.binary()))[0].reshape(len(values), -1)


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield (row slice, texts) pairs of about ``slice_bytes`` bytes. Texts are never split; nulls become empty strings."""
    texts = as_strings(texts)
    for row_slice in iter_bounded_slices(
        pc.binary_length(texts).to_numpy(), slice_bytes
    ):
        yield row_slice, texts[row_slice]


def broadcast(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a size-bounded model with its code. Return a loader that each task calls to deserialize its own copy."""
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(broadcast_model.value)


def map_batches(
    texts_df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to full-text rows in small batches, releasing unused memory after each partition."""

    def compute(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _limit_batch_bytes(texts_df.sparkSession)
    return texts_df.mapInArrow(compute, schema)


def map_texts(
    text: Column,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to text slices in an Arrow UDF. Each task creates one kernel, which may cache tables across slices."""

    @arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield pa.concat_arrays(
                [kernel(texts) for _, texts in iter_text_slices(batch, slice_bytes)]
            )
        _release_memory()

    _limit_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not inline and re-evaluate it in every filter on its result.
    return compute.asNondeterministic()(text.cast("string"))


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Lower the session's Arrow batch byte limit unless the user has set it, as workers hold several copies of a batch."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across tasks and would retain memory the JVM needs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def coalesce_batches(batches: Batches, row_threshold: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they exceed ``row_threshold`` rows. Never yield an empty batch."""
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) > row_threshold:
            combined, pending = pa.concat_batches(pending), []
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset. Comparison is null-safe."""
    key_changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.not_equal(previous.is_null(), current.is_null()),
        )
        key_changed |= differs.to_numpy(zero_copy_only=False)
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(batch)]))


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches. Each group must fit in memory."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(group_offsets(pending, keys)[-2])
        if last_group_start:
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending
