"""File utilities that work on any file system accessible to Spark."""

import posixpath
import uuid
from collections.abc import Callable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def find_file_larger_than(
    spark: SparkSession, paths: list[str], threshold_bytes: int
) -> str | None:
    """Return the URI of a file at or under ``paths`` that exceeds ``threshold_bytes``, or ``None`` if none does."""
    if candidate_paths := [
        path for path in paths if get_total_bytes(spark, path) > threshold_bytes
    ]:
        files_df = (
            spark.read.format("binaryFile")
            .load(candidate_paths)
            .filter(col("length") > threshold_bytes)
        )
        return files_df.agg(F.min("_metadata.file_path")).first()[0]
    return None


def head(spark: SparkSession, uri: str, num_bytes: int) -> str:
    """Read the first ``num_bytes`` bytes of a file as text, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    with closing(fs.open(hadoop_path)) as stream:
        codec = codec_factory.getCodec(hadoop_path)
        return (
            (codec.createInputStream(stream) if codec else stream)
            .readNBytes(num_bytes)
            .decode(errors="replace")
        )


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that is deleted on application exit and return its full URI. It must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> bool:
    """Write ``path`` using ``write_fn`` unless it already exists, and return whether it was written.

    The output goes to a hidden temporary path and is renamed on completion, so a partial write is never mistaken
    for a complete one.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    write_fn(temp_path)
    if not fs.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not publish {temp_path} as {path}")
    return True


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no public accessor."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
