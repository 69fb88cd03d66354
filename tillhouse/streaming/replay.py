"""Replay snapshot tables as incoming files, writing every row exactly once and unchanged."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_date

from tillhouse.session import run_concurrently
from tillhouse.sources.snapshot import Snapshot

QUANTILE_ACCURACY = 100


def replay(
    snapshot: Snapshot, tables: Sequence[str], inbox_root: str, waves: int
) -> Iterator[int]:
    """Write each table to ``<inbox_root>/<table>`` in arrival order, yielding after each wave."""
    if waves < 1:
        raise ValueError("A replay needs at least one wave")
    chunks_by_inbox = {
        f"{inbox_root}/{table}": _split_into_waves(snapshot.table(table), waves)
        for table in tables
    }
    for wave in range(waves):
        write_tasks = (
            partial(chunks[wave].write.parquet, inbox, mode="append")
            for inbox, chunks in chunks_by_inbox.items()
        )
        run_concurrently(snapshot.spark, write_tasks)
        yield wave


def replay_as_files(lines_df: DataFrame, inbox: str, waves: int) -> Iterator[int]:
    """Reconstruct the original text files from a table of lines, yielding after each wave."""
    file_keys = ["delivery_id", "file_path"]
    for wave, wave_df in enumerate(_split_into_waves(lines_df, waves)):
        sorted_df = (
            wave_df.repartition(*file_keys)
            .sortWithinPartitions(*file_keys, "line_no")
            .drop("line_no")
        )
        sorted_df.write.partitionBy(*file_keys).mode("append").text(inbox)
        yield wave


def _split_into_waves(df: DataFrame, waves: int) -> list[DataFrame]:
    """Split the rows by arrival order into consecutive chunks of roughly equal size."""
    arrival_order = _arrival_order(df)
    percentiles = [(wave + 1) / waves for wave in range(waves)]
    boundaries = (
        df.agg(
            percentile_approx(arrival_order, percentiles, QUANTILE_ACCURACY)
        ).first()[0]
        or [0] * waves
    )
    chunks = []
    for boundary in boundaries[:-1]:
        chunks.append(df.filter(arrival_order <= boundary))
        df = df.filter(arrival_order > boundary)
    return [*chunks, df]


def _arrival_order(df: DataFrame) -> Column:
    """Return a numeric sort key that increases in arrival order and is equal for rows from the same file."""
    if "delivery_id" in df.columns:
        return col("delivery_id")
    return unix_date("business_date") if "business_date" in df.columns else col("id")
