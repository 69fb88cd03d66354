"""Split CSV files into records, using the same grammar regardless of file size.

Outside quoted fields, LF or CR terminates a record, and empty lines are skipped. Only a quote at the start of a field
opens a quoted field. Text is first split into chunks that start outside quotes, then the same regex extracts the records
from each chunk. A small file is a single chunk. A large file is read as lines in parallel, and only lines belonging to
multiline records are materialized and reassembled.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from tillhouse.functions.csv_text import (
    RECORD_PATTERN,
    ends_inside_quotes,
    ends_outside_quotes,
)
from tillhouse.operators.joins import flag_shared_keys
from tillhouse.operators.skew import (
    latest,
    total,
    with_group_aggregates,
    with_running_aggregates,
)
from tillhouse.scratch import materialize_as_table
from tillhouse.sources import storage

# A line's position: its file, input split and order within that split. One line can contain several records.
LINE_POSITION_COLUMNS = ("_part", "_split", "_row")
RECORD_POSITION_COLUMNS = (*LINE_POSITION_COLUMNS, "_record")
# Maximum record size. Files up to this size are read by a single task.
CHUNK_BYTES = 32 << 20

_BLOCK_BITS = 6
_HEAD_BYTES = 1 << 13
_SPREAD_BYTES = 4 << 20
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def position() -> list[Column]:
    """Return the ``LINE_POSITION_COLUMNS`` expressions. Select them directly from a file scan, before any shuffle."""
    position_exprs = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return [
        expr.alias(name) for name, expr in zip(LINE_POSITION_COLUMNS, position_exprs)
    ]


def read_records(
    spark: SparkSession, paths: list[str], whole_file_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each CSV record into ``value``, with ``RECORD_POSITION_COLUMNS`` and an ``is_header`` flag."""
    is_small_file = col("_metadata.file_size") <= whole_file_bytes
    text = col("value")
    without_bom = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    small_files = spark.read.text(paths, wholetext=True).filter(is_small_file)
    records = _split_chunks_into_records(
        small_files.select(
            without_bom.alias("value"), *position(), lit(True).alias("is_header")
        )
    )
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(small_files.inputFiles()) < parallelism
        and sum(storage.get_total_bytes(spark, path) for path in paths) > _SPREAD_BYTES
    ):
        # Splitting records is cheap but parsing is expensive, so repartition when there are fewer files than cores.
        records = records.repartition(parallelism, *RECORD_POSITION_COLUMNS)
    if large_file := storage.find_file_larger_than(spark, paths, whole_file_bytes):
        # Either line separator yields the same records, but matching the file's separator keeps lines short.
        line_sep = (
            "\r"
            if re.match(
                rf"[\r\n]*+{RECORD_PATTERN}\r[^\n]",
                storage.head(spark, large_file, _HEAD_BYTES),
            )
            else "\n"
        )
        lines = (
            _with_fixed_splits(spark)
            .read.text(paths, lineSep=line_sep)
            .filter(~is_small_file)
            .select("value", *position())
        )
        records = records.union(assemble_records(lines, line_sep))
    return records


def read_first_record(spark: SparkSession, paths: list[str]) -> str | None:
    """Return the first record of the first file that has one, reading only the start of that file."""
    for file_path in sorted(spark.read.text(paths).inputFiles()):
        for num_bytes in (_HEAD_BYTES, CHUNK_BYTES):
            head = storage.head(spark, file_path, num_bytes).removeprefix("\ufeff")
            if (match := re.search(RECORD_PATTERN, head)) and (
                match.end() < len(head) or num_bytes == CHUNK_BYTES
            ):
                return match[0]
    return None


def assemble_records(lines: DataFrame, line_sep: str = "\n") -> DataFrame:
    """Assemble lines that were split on ``line_sep`` into records, as returned by ``read_records``.

    Lines after a stray quote are not collected unless they close it correctly within ``CHUNK_BYTES``. Instead, only
    the opening line is emitted, as a record with malformed quoting. ``lines`` must have ``value`` and
    ``LINE_POSITION_COLUMNS``. It is scanned three times rather than materialized, so positions must be deterministic.
    """
    text = col("value")
    continuation = concat(lit('"'), "value")
    quote_flags = {
        "opens": ends_inside_quotes(text),
        "closes": ends_outside_quotes(continuation),
    }
    quote_flags = {
        name: text.contains('"') & condition for name, condition in quote_flags.items()
    }
    spans = materialize_as_table(_find_record_spans(lines.withColumns(quote_flags)))
    lines = flag_shared_keys(
        lines, _explode_span_positions(spans), LINE_POSITION_COLUMNS, "maybe_spanned"
    )
    candidate_lines = materialize_as_table(
        lines.filter("maybe_spanned").withColumns(quote_flags)
    )
    join_condition = [
        col("_part") == col("part"),
        col("_split") == col("split"),
        shiftright("_row", _BLOCK_BITS) == col("block"),
        col("_row").between(col("first"), col("last")),
    ]
    is_first_line = col("starts") & (col("_row") == col("first"))
    span_lines = with_group_aggregates(
        materialize_as_table(candidate_lines.join(spans, join_condition)),
        ["_part", "span"],
        sound=bool_and(is_first_line | col("closes") | ends_inside_quotes(continuation))
        & bool_or(~is_first_line & col("closes"))
        & (F.sum(octet_length(text) + 1) <= CHUNK_BYTES),
    )
    sorted_lines = sort_array(
        collect_list(struct("_split", "_row", "is_header", "value"))
    )
    chunks = span_lines.filter(col("sound") | is_first_line).groupBy("_part", "span")
    chunks = chunks.agg(
        sorted_lines[0]
        .withField("value", array_join(sorted_lines["value"], line_sep))
        .alias("chunk")
    )
    single_lines = lines.filter("NOT maybe_spanned").union(
        candidate_lines.join(spans, join_condition, "left_anti").select(*lines.columns)
    )
    single_lines = single_lines.select(
        *LINE_POSITION_COLUMNS, lit(False).alias("is_header"), "value"
    )
    return _split_chunks_into_records(
        single_lines.unionByName(chunks.select("_part", "chunk.*"))
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so input splits stay the same across scans, even if settings or executors change."""
    session = spark.newSession()
    settings = {
        _MIN_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _explode_span_positions(spans: DataFrame) -> DataFrame:
    """Return the ``LINE_POSITION_COLUMNS`` of every line covered by the spans."""
    block_start = shiftleft("block", _BLOCK_BITS)
    row_ids = sequence(
        greatest("first", block_start),
        least("last", block_start + (2**_BLOCK_BITS - 1)),
    )
    return spans.select("part", "split", explode(row_ids)).toDF(*LINE_POSITION_COLUMNS)


def _find_record_spans(lines: DataFrame) -> DataFrame:
    """Find the line ranges of headers and multiline records, with one row per block that a range overlaps.

    The quote state at the start of a line is derived from the few lines that can change it. A line flagged as both
    ``opens`` and ``closes`` toggles the state, and a line with only one of those flags sets it.
    """
    opens, closes = col("opens"), col("closes")
    is_non_empty = col("value").rlike(r"[^\r\n]").alias("filled")
    # Create a marker for each state-changing line, plus the first blank line and first other line of each split.
    transition_row = when(opens | closes, col("_row")).alias("own_mark")
    markers = lines.groupBy(
        "_part", "_split", opens, closes, is_non_empty, transition_row
    )
    markers = markers.agg(F.min("_row").alias("first"), F.max("_row").alias("last"))

    window_args = ["_part"], ["_split", "first"]
    running_counts = {
        "swaps": total((opens & closes).cast("int")),
        "seen": total(col("filled").cast("int")),
    }
    markers = with_running_aggregates(
        materialize_as_table(markers), *window_args, **running_counts
    )
    markers = with_running_aggregates(
        markers,
        *window_args,
        set_to=latest(when(opens != closes, opens.cast("int") + col("swaps"))),
    )
    starts_in_quotes = (zeroifnull("set_to") + col("swaps")) % 2 == 1
    markers = markers.withColumn("is_header", col("filled") & (col("seen") == 0))
    markers = markers.withColumn(
        "starts", col("is_header") | (~starts_in_quotes & opens)
    )
    markers = with_running_aggregates(
        markers, *window_args, started=total(col("starts").cast("int"))
    )

    split_window = Window.partitionBy("_part", "_split")
    range_end = coalesce(
        lead("first").over(split_window.orderBy("first")) - 1,
        F.max("last").over(split_window),
    )
    ends_in_quotes = when(starts_in_quotes, ~closes).otherwise(opens)
    markers = markers.withColumn(
        "last", when(ends_in_quotes, range_end).otherwise(col("first"))
    )
    return markers.filter(starts_in_quotes | col("starts")).select(
        col("_part").alias("part"),
        col("_split").alias("split"),
        explode(
            sequence(shiftright("first", _BLOCK_BITS), shiftright("last", _BLOCK_BITS))
        ).alias("block"),
        (col("started") + col("starts").cast("int")).alias("span"),
        *("first", "last", "starts", "is_header"),
    )


def _split_chunks_into_records(chunks: DataFrame) -> DataFrame:
    exploded_records = posexplode(
        regexp_extract_all("value", lit(RECORD_PATTERN), 0)
    ).alias("_record", "value")
    records = chunks.select(*LINE_POSITION_COLUMNS, exploded_records, "is_header")
    return records.withColumn("is_header", col("is_header") & (col("_record") == 0))
