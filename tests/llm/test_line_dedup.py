"""Test that exact and near-duplicate lines are removed and all other content is preserved."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
)
from tillhouse.llm.edit_distance import levenshtein, within_edit_distance
from tillhouse.llm.line_dedup import SimHash, dedup_lines, hash_words
from tillhouse.llm.linking import _verify_candidates
from tillhouse.llm.words import normalize_texts


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def blocks(lines):
    return SimHash().sketches(hash_words(pa.array(lines))[1]).view(np.uint32)


@settings(deadline=None, max_examples=300)
@given(st.text("ab é", max_size=80), st.text("ab é", max_size=80), st.integers(0, 30))
def test_edit_distance_matches_reference(left, right, limit):
    assert levenshtein(left, right) == reference_edit_distance(left, right)
    assert within_edit_distance(left, right, limit) == (
        reference_edit_distance(left, right) <= limit
    )


def test_very_long_lines_with_sparse_edits_skip_levenshtein(monkeypatch):
    rng = random.Random(3)
    line = generate_text(rng, 200_000)
    monkeypatch.delattr("tillhouse.llm.edit_distance.levenshtein")
    assert within_edit_distance(
        line, f"start {replace_random_words(rng, line, 500)} end", len(line) // 100
    )


def test_edit_distance_limit_is_exact_for_long_lines():
    rng = random.Random(4)
    line = generate_text(rng, 1000)
    for other in (
        replace_random_words(rng, line, 150),
        "#" * 900 + line[900:-1],
        line[700:] + "#",
        generate_text(rng, 1000),
    ):
        distance = levenshtein(line, other)
        assert within_edit_distance(line, other, distance)
        assert not within_edit_distance(line, other, distance - 1)


def test_long_shuffled_lines_are_rejected_without_full_dp_table(monkeypatch):
    rng = random.Random(5)
    words = generate_text(rng, 5000).split()
    cell_counts = []
    line = " ".join(words)
    shuffled = " ".join(rng.sample(words, len(words)))

    def levenshtein_spy(left, right):
        cell_counts.append(len(left) * len(right))
        return levenshtein(left, right)

    monkeypatch.setattr("tillhouse.llm.edit_distance.levenshtein", levenshtein_spy)
    assert not within_edit_distance(line, shuffled, len(line) * 15 // 100)
    assert sum(cell_counts) < len(line) ** 2 / 10


def test_rotated_lines_are_rejected_without_levenshtein(monkeypatch):
    line = generate_text(random.Random(7), 100)
    monkeypatch.delattr("tillhouse.llm.edit_distance.levenshtein")
    assert not SimHash().confirm(line, line[len(line) // 3 :] + line[: len(line) // 3])


def test_distance_bounds_do_not_prune_shifted_pairs_at_limit():
    rng = random.Random(8)
    for _ in range(60):
        line = edited = generate_text(rng, 25)
        # Deliberately corrupt the copy with synthetic edits.
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(edited))
            edited = (
                edited[:pos]
                + "é" * rng.randrange(15)
                + edited[pos + rng.randint(1, 15) :]
            )
        distance = reference_edit_distance(line, edited)
        for pair in ((line, edited), (edited, line)):
            assert levenshtein(*pair, distance) == distance
            assert within_edit_distance(*pair, distance)
            assert not within_edit_distance(*pair, distance - 1)


@pytest.mark.parametrize("percent", [1, 50, 85, 100])
def test_batch_verification_matches_full_levenshtein(percent):
    rng = random.Random(9)
    pairs = [("", ""), ("", "a"), ("a\0", "a"), ("a" * 3000, "a" * 2900 + "b" * 100)]
    # Synthetic test data: random strings paired with deliberately corrupted copies.
    for size in [*range(1, 130), 400, 430, 860] * 2:
        alphabet = rng.choice(["ab", "abcdefg \0é𝔞"])
        line = edited = "".join(rng.choices(alphabet, k=size))
        for _ in range(rng.randint(0, 2 + size * (100 - percent) // 120)):
            pos = rng.randint(0, len(edited))
            inserted = "".join(rng.choices(alphabet, k=rng.randrange(4)))
            edited = edited[:pos] + inserted + edited[pos + rng.randrange(4) :]
        pairs.append((line, edited))
        shift = size * (100 - percent) // 200 + rng.randrange(2)
        shifted = [
            line[shift:] + "#" * shift,
            "#" * shift + line[:-shift],
            line[2 * shift :],
        ]
        pairs.append((rng.choice(shifted), line))
    expected = [
        100 * levenshtein(*pair) <= (100 - percent) * max(map(len, pair))
        for pair in pairs
    ]
    assert SimHash(percent / 100).confirm_each(*zip(*pairs)).tolist() == expected
    assert SimHash(percent / 100).confirm_each([], []).tolist() == []


def test_verification_batches_candidates_and_skips_connected_pairs(monkeypatch):
    rng, compared = random.Random(10), []
    line = generate_text(rng, 60)
    # Synthetic near-duplicates with a typo at every 16th character.
    near_duplicates = [
        "".join("x" if pos % 16 == start else char for pos, char in enumerate(line))
        for start in range(16)
    ]
    texts = [generate_text(rng, 60), *near_duplicates]
    nodes = list(range(len(texts)))
    tile = {
        "tile": [0] * len(nodes),
        "node": nodes,
        "component": nodes,
        "partners": [nodes[:node] for node in nodes],
    }

    class SimHashSpy(SimHash):
        def confirm_each(self, left_texts, right_texts):
            compared.extend(left_texts)
            return super().confirm_each(left_texts, right_texts)

    monkeypatch.delattr("tillhouse.llm.edit_distance.levenshtein")
    (edges,) = _verify_candidates(
        SimHashSpy(), [pa.record_batch({**tile, "text": texts})]
    )
    assert edges.to_pydict() == {"node": nodes[2:], "component": [1] * len(nodes[2:])}
    assert len(compared) < 3 * len(nodes)


def test_sketches_are_independent_of_long_line_threshold(monkeypatch):
    rng = random.Random(11)
    lines = [generate_text(rng, rng.choice([1, 3, 6, 47, 48, 300])) for _ in range(100)]
    expected = blocks(lines)
    for threshold in (1, 10**6):
        monkeypatch.setattr("tillhouse.llm.line_dedup._LONG_LINE_FEATURES", threshold)
        assert np.array_equal(blocks(lines), expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text() | st.text("aZ9 .ÉİȺẞΣ—“中\u0301\u212a")))
def test_normalization_matches_regex_reference(texts):
    texts = pa.array(["É", *texts], pa.string())[1:]
    assert normalize_texts(texts) == pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM\pN]", " "
    )


def test_normalization_skips_regex_for_cached_characters(monkeypatch):
    normalize_texts(pa.array(["Élan — À"]))
    monkeypatch.delattr(pc, "replace_substring_regex")
    assert normalize_texts(pa.array(["À—É", "—"])).to_pylist() == ["à é", " "]


def test_blocks_collide_for_most_single_word_edits_but_not_unrelated_lines():
    rng = random.Random(1)
    lines = [generate_text(rng, rng.choice([10, 20, 60, 400])) for _ in range(400)]
    originals = blocks(lines)
    variants = blocks([replace_random_words(rng, line, 1) for line in lines])
    assert (originals == variants).any(axis=1).mean() > 0.9
    assert len(np.unique(originals)) == originals.size


def test_dedup_lines_matches_brute_force(spark):
    rng = random.Random(2)
    templates = [generate_text(rng, 14) for _ in range(3)]
    pool = [
        *(
            replace_random_words(rng, line, rng.randint(0, 3))
            for line in templates * 20
        ),
        generate_text(rng, 20_000),
        "",
        "--",
    ]
    texts = [
        *("\n".join(rng.sample(pool, 4)) for _ in range(40)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    split_texts = [(text or "").split("\n") for text in texts]
    lines = {
        (doc_id, pos): line
        for doc_id, doc_lines in enumerate(split_texts)
        for pos, line in enumerate(doc_lines)
    }
    normalized = {
        key: line
        for key, line in zip(lines, SimHash().prepare(pa.array(lines.values())))
        if line
    }
    sketches = dict(zip(normalized, blocks(list(normalized.values()))))

    def is_near_duplicate(left_key, right_key):
        left = normalized[left_key]
        right = normalized[right_key]
        if left == right or not (sketches[left_key] == sketches[right_key]).any():
            return left == right
        return 100 * reference_edit_distance(left, right) <= 15 * max(
            len(left), len(right)
        )

    components = brute_force_components(list(normalized), is_near_duplicate)
    assert len(set(components.values())) < len(set(normalized.values())) - 10
    expected = []
    for doc_id, text in enumerate(texts):
        removed_positions = [
            pos
            for (line_doc_id, pos), root in components.items()
            if line_doc_id == doc_id and (line_doc_id, pos) != root
        ]
        retained_lines = [
            line
            for (line_doc_id, pos), line in lines.items()
            if line_doc_id == doc_id and pos not in removed_positions
        ]
        expected.append((doc_id, text and "\n".join(retained_lines), removed_positions))
    assert_rows(dedup_lines(documents(spark, texts), tile_nodes=4), expected)


def test_removes_lines_within_edit_threshold_regardless_of_length(spark):
    rng = random.Random(6)
    # The word replacements and typos are synthetic test data.
    long_lines = [
        generate_text(rng, num_words)
        for num_words in (8, 15, 50, 200)
        for _ in range(40)
    ]
    short_lines = [
        generate_text(rng, num_words) for num_words in (1, 2, 3, 5) for _ in range(20)
    ]
    pairs = [
        (line, replace_random_words(rng, line, len(line.split()) // 7))
        for line in long_lines
    ]
    pairs = [
        pair
        for pair in [*pairs, *((line, f"{line[:-1]}x") for line in short_lines)]
        if SimHash().confirm(*pair)
    ]
    deduped_df = dedup_lines(documents(spark, ["\n".join(pair) for pair in pairs]))
    assert (
        deduped_df.filter("array_contains(removed_lines, 1)").count()
        >= 0.99 * len(pairs)
        > 190
    )


def test_removes_nearly_all_similar_line_pairs_from_corpus(spark, data_dir):
    def count_similar_pairs(df):
        """Count similar line pairs without sketches, using lines that share several rare word bigrams as candidates."""
        lines = [line for row in df.collect() for line in (row.text or "").split("\n")]
        inverted_index = defaultdict(list)
        for line in sorted(set(SimHash().prepare(pa.array(lines)))):
            for bigram in set(pairwise(line.split())):
                inverted_index[bigram].append(line)
        overlap_counts = Counter(
            pair
            for postings in inverted_index.values()
            if len(postings) < 30
            for pair in combinations(postings, 2)
        )
        return sum(
            SimHash().confirm(*pair)
            for pair, count in overlap_counts.items()
            if count > max(1, len(pair[0]) // 50)
        )

    corpus_df = spark.read.parquet(
        str(data_dir / "sf0.01" / "documents.parquet")
    ).select("doc_id", "text")
    count_before = count_similar_pairs(corpus_df)
    assert count_before > 200
    assert count_similar_pairs(dedup_lines(corpus_df)) <= count_before // 200


def test_ignores_case_and_punctuation_and_preserves_edge_case_rows(spark):
    rows = [
        (2, "All rights reserved.\n}\nown\nOWN!", "}\nown", [0, 3]),
        (2, "All rights reserved.\n}\nown\nOWN!", "}\nown", [0, 3]),
        (None, "}\n ALL RIGHTS — reserved\r", "}\n ALL RIGHTS — reserved\r", []),
        (3, "reserved rights all", "reserved rights all", []),
        (4, "own", "", [0]),
    ]
    ids, texts, _, _ = zip(*rows)
    conflicting_columns_df = documents(
        spark, texts, ids, row=ids, cuts=texts, removed_lines=texts
    )
    assert_rows(
        dedup_lines(conflicting_columns_df),
        [
            (doc_id, deduped_text, doc_id, text, removed_positions)
            for doc_id, text, deduped_text, removed_positions in rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(dedup_lines(documents(spark, [])), [])
