"""Helpers for building small test corpora. All words, languages and insults are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es".split(),
    "south": "ó ñ ja ga mi ta bo co ez ar ue ll".split(),
    "east": "жа ко ри ну ле да ши во ты мя".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "12 345 !?",
    "x",
    "  Two  WORDS ",
    "it's 'S don't é É İ ΟΔΟΣ. ß ×, é, J̌ a b c\x1cd\x00e",
    "日本語のテキスト、句読点。 \U0001f642\U0001d400 ﻿�",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s></s><unk>",
    "a" * 700 + " " * 50 + "!" * 300 + ".,.,",
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text with generated words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts, ids=None, **extra_columns) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text` and any extra columns. IDs default to each text's index."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking every pair."""
    components = {node: node for node in nodes}
    for src in nodes:
        for dst in nodes:
            if components[src] != components[dst] and has_edge(src, dst):
                low, high = sorted((components[src], components[dst]))
                components = {
                    node: low if label == high else label
                    for node, label in components.items()
                }
    return components
