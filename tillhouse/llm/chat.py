"""Format conversations for training using vectorized operations on Arrow buffers.

Each turn has three segments: header, content and footer. Segment lengths are converted to cumulative offsets and then
to scatter indices, so each segment type is copied into one preallocated Arrow buffer in a single step.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from tillhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    as_strings,
    iter_bounded_slices,
    buffers,
    from_buffers,
    group_offsets,
    sizes_to_offsets,
    ranges,
    rebatch_by_group,
)
from tillhouse.operators.skew import (
    total,
    with_group_aggregates,
    with_running_aggregates,
)
from tillhouse.scratch import materialize_as_table

PART_BYTES = 8 << 20
TURN_OVERHEAD_BYTES = 32

# The header and footer of each role's turns.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class ChatTemplate:
    """The control tokens that start a conversation and delimit its turns.

    For a role without its own markers, the header is the role name between the first two ``other`` tokens, and the
    footer is the third. Control tokens in text are escaped with a backslash after their first character, even if they
    already have backslashes there. Escaping is reversible, prevents turn injection and leaves other text unchanged.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        opening: str = "<s>",
        other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]"),
        trained_role: str = "assistant",
    ):
        self.markers = dict(markers)
        self.opening = opening
        self.other = other
        self.trained_role = trained_role
        control_tokens = sorted(
            {opening, *other, *(marker for pair in markers.values() for marker in pair)}
        )
        if not all(
            re.fullmatch(r"[<\[][\w/|]+[>\]]", token, re.ASCII)
            for token in control_tokens
        ):
            raise ValueError(
                "A control string must be a name in angle or square brackets"
            )
        self._roles = {header: role for role, (header, _) in markers.items()}
        if len({opening, other[0], *self._roles}) < len(markers) + 2:
            raise ValueError("Every role needs a header of its own")
        suffixes = "|".join(re.escape(token[1:]) for token in control_tokens)
        self._escapable = rf"([<\[])(\\*(?:{suffixes}))"
        self._escaped = rf"([<\[])\\(\\*(?:{suffixes}))"
        self._control = f"({'|'.join(map(re.escape, control_tokens))})"

    def escape(self, texts: pa.StringArray) -> pa.StringArray:
        """Escape the control tokens in each text."""
        return pc.replace_substring_regex(texts, self._escapable, r"\1\\\2")

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(self._escaped, r"\1\2", text)

    def frames(self, roles: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
        """Return the header and footer for each role."""
        role_indices = pc.index_in(roles, pa.array(list(self.markers), pa.string()))
        headers, footers = (
            pa.array([pair[i] for pair in self.markers.values()], pa.string())
            for i in (0, 1)
        )
        fallback_headers = pc.binary_join_element_wise(
            self.other[0], self.escape(roles), self.other[1], ""
        )
        return pc.coalesce(headers.take(role_indices), fallback_headers), pc.fill_null(
            footers.take(role_indices), self.other[2]
        )

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, or one part of it, into ``(role, text)`` pairs."""
        pieces = re.split(self._control, formatted)
        segments = zip(pieces[1::2], map(self.unescape, pieces[2::2]))
        for token, content in segments:
            if token in self._roles:
                yield self._roles[token], content
            elif token == self.other[0]:
                yield content, next(segments)[1]
            if token != self.opening:
                next(segments)


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``text``, ``loss`` and ``whole``. ``loss`` lists the ``start`` and ``end`` offsets,
    in code points, of each text from the trained role. A conversation of up to ``part_bytes`` produces one row with
    ``whole`` set to true. Longer ones are split at turn boundaries into parts of about that size and formatted by
    different tasks; concatenating them in ``part`` order gives the same text.

    Turns are ordered by number (nulls last), then role and text. Duplicate rows are kept as repeated turns. A null role
    or text is treated as empty, and null IDs form one conversation. Other columns are ignored. Empty input gives an
    empty result.
    """
    template = template or ChatTemplate()
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = turns.select("conv_id", "turn", role, text)
    turn_bytes = octet_length("role") + octet_length("text") + TURN_OVERHEAD_BYTES
    sort_keys = [asc_nulls_last("turn"), "role", "text"]

    def format_parts(df: DataFrame, whole: bool) -> DataFrame:
        key_type = turns.schema["conv_id"].dataType.simpleString()
        schema = f"conv_id {key_type}, part long, text string, loss array<struct<start: long, end: long>>"
        sorted_df = df.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", *sort_keys
        )
        return sorted_df.mapInArrow(
            partial(_format_batches, template), schema
        ).withColumn("whole", lit(whole))

    first_part = lit(0).cast("long")
    if (
        turns.groupBy("conv_id")
        .agg(F.sum(turn_bytes).alias("bytes"))
        .filter(col("bytes") > part_bytes)
        .isEmpty()
    ):
        return format_parts(turns.withColumn("part", first_part), whole=True)
    sized_df = with_group_aggregates(
        turns.withColumn("row", monotonically_increasing_id()),
        ["conv_id"],
        bytes=F.sum(turn_bytes),
    )
    sized_df = materialize_as_table(sized_df)
    is_oversized = col("bytes") > part_bytes
    oversized_df = with_running_aggregates(
        sized_df.filter(is_oversized),
        ["conv_id"],
        [*sort_keys, "row"],
        before=total(turn_bytes),
    )
    parts_df = format_parts(
        oversized_df.withColumn("part", expr(f"before div {part_bytes}")), whole=False
    )
    return format_parts(
        sized_df.filter(~is_oversized).withColumn("part", first_part), whole=True
    ).union(parts_df)


def _format_batches(
    template: ChatTemplate, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["conv_id", "part"]):
        group_bounds = group_offsets(batch, ["conv_id", "part"])
        sizes = np.add.reduceat(
            pc.binary_length(batch["text"]).to_numpy(),
            group_bounds[:-1],
            dtype=np.int64,
        )
        for chunk in iter_bounded_slices(sizes, SLICE_BYTES):
            bounds = group_bounds[chunk.start : chunk.stop + 1]
            yield _assemble_turns(
                template, batch[bounds[0] : bounds[-1]], bounds - bounds[0]
            )


def _assemble_turns(
    template: ChatTemplate, turns: pa.RecordBatch, group_bounds: np.ndarray
) -> pa.RecordBatch:
    """Format each group of turns as one row. ``group_bounds`` holds the start offsets plus the final end offset."""
    roles = as_strings(turns["role"])
    headers, footers = template.frames(roles)
    is_first_turn = np.isin(np.arange(len(turns)), group_bounds) & (
        turns["part"].to_numpy() == 0
    )
    headers = pc.binary_join_element_wise(
        pc.if_else(is_first_turn, template.opening, ""), headers, ""
    )
    segments = headers, template.escape(as_strings(turns["text"])), footers

    byte_offsets, char_offsets = (
        sizes_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )
    output = pa.allocate_buffer(int(byte_offsets[-1]))
    for i, segment in enumerate(segments):
        data, offsets = buffers(segment)
        np.frombuffer(output, np.uint8)[
            ranges(byte_offsets[i:-1:3], np.diff(offsets))
        ] = data

    is_trained_role = pc.equal(roles, template.trained_role).to_numpy(
        zero_copy_only=False
    )
    row_starts = np.repeat(char_offsets[3 * group_bounds[:-1]], np.diff(group_bounds))
    loss_bounds = [(char_offsets[i::3] - row_starts)[is_trained_role] for i in (1, 2)]
    spans = pa.StructArray.from_arrays(loss_bounds, ["start", "end"])
    keys = turns.select(["conv_id", "part"]).take(group_bounds[:-1])
    formatted = keys.append_column(
        "text", from_buffers(output, byte_offsets[3 * group_bounds], pa.string())
    )
    return formatted.append_column(
        "loss",
        pa.ListArray.from_arrays(
            sizes_to_offsets(is_trained_role)[group_bounds], spans
        ),
    )
