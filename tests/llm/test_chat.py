"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS
from tillhouse.llm.chat import ChatTemplate, format_conversations

TURNS = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[SAYS]",
    "[",
    "<",
    "\\",
    "INST]",
    "/s>",
    "é\U0001f642",
    "\n",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_prevents_turn_injection(text):
    template = ChatTemplate()
    escaped = template.escape(pa.array([text]))[0].as_py()
    assert list(template.turns(f"<s>[INST]{escaped}[/INST]")) == [("user", text)]


def test_applies_template_and_computes_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 1, "user", "a\\b"),
        (1, None, "tool", None),
    ]
    text = "<s>[INST]a\\b[/INST][ANSWER]é<\\/s></s>[ROLE]tool[SAYS][/ROLE]"
    assert_rows(
        format_conversations(spark.createDataFrame(rows, TURNS)),
        [(1, 0, text, [(27, 33)], True)],
    )
    assert_rows(format_conversations(spark.createDataFrame([], TURNS)), [])


@pytest.mark.parametrize("part_bytes", [10**8, 2000])
def test_turns_and_loss_spans_round_trip(spark, as_if_large, part_bytes):
    rng, template = random.Random(1), ChatTemplate()
    roles = ["user", "assistant", "assistant", "system", None, "[SAYS]"]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(FRAGMENTS, k=5)) for _ in range(30)),
    ]
    rows = [
        (
            rng.choice([*[1] * 30, None, *range(20)]),
            rng.choice([None, *range(9)]),
            role,
            rng.choice(texts),
        )
        for role in rng.choices(roles, k=600)
    ]
    rows += [*rows[:50], (99, 0, "assistant", "long " * 600_000)]
    turns_df = spark.createDataFrame(rows, TURNS).selectExpr(
        "*", "1 AS part", "2 AS bytes"
    )
    formatted = (
        format_conversations(turns_df, template, part_bytes)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    expected = defaultdict(list)
    actual = defaultdict(str)
    loss_texts = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    for part in sorted(formatted, key=lambda part: part.part):
        actual[part.conv_id] += part.text
        loss_texts[part.conv_id] += [
            template.unescape(part.text[start:end]) for start, end in part.loss
        ]
    assert {
        conv_id: list(template.turns(text)) for conv_id, text in actual.items()
    } == expected
    assert all(text.rfind("<s>") == 0 for text in actual.values())
    assert loss_texts == {
        conv_id: [text for role, text in turns if role == "assistant"]
        for conv_id, turns in expected.items()
    }
    assert (len({part.task for part in formatted if part.conv_id == 1}) > 1) == (
        part_bytes == 2000
    )


def test_rejects_ambiguous_template():
    for markers in (
        {"user": ("User:", "</s>")},
        {"user": ("[A]", "</s>"), "assistant": ("[A]", "</s>")},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(markers)
