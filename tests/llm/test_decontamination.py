"""Test candidate filtering and bit-parallel edit distance against a dynamic programming reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcast.llm import decontamination
from rowcast.llm.decontamination import (
    MatchTolerance,
    find_closest_match,
    find_contamination,
    flag_contamination,
)
from rowcast.reports import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    make_dirty_corpus,
)

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.integers(0, 3)


def reference_edit_distance(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for position, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        candidates.append((column[-1], position))
    return min(candidates)


@settings(max_examples=300, deadline=None, database=None)
@given(
    pattern=st.lists(SYMBOLS, min_size=1, max_size=90),
    text=st.lists(SYMBOLS, max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("percent", [0, 30])
def test_finds_all_matches_within_tolerance_across_blocks(spark, monkeypatch, percent):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    rng = random.Random(0)
    items, texts = (
        {i: rng.choices("abcd", k=rng.randint(3, max_words)) for i in range(count)}
        for count, max_words in ((20, 16), (60, 70))
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if (distance := reference_edit_distance(item, text)[0])
        <= len(item) * percent // 100
    ]
    docs_df = make_corpus(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    items_df = create_local_df(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        ITEM_SCHEMA,
    )
    matches_df = find_contamination(
        docs_df, items_df, MatchTolerance(percent / 100, min_words=3)
    )
    assert len(expected) > 20
    assert sorted(row[:3] for row in matches_df.collect()) == expected


def test_reports_match_offsets_with_dirty_documents_and_items(spark):
    # A synthetic exam question.
    item = "Which river runs through the old town of Vérone and how long is it?"
    reworded = (
        "WHICH river flows through the old town of VÉRONE, and how very long is it"
    )
    prefix = f"😀 {generate_text(1, 40_000)} "
    fragments = {3: item[:34], 4: item[34:], 5: "one two"}
    texts = (
        EDGE_CASE_TEXTS
        | fragments
        | {1: f"{prefix}{reworded}? Yes.", 2: f"{item} {item}"}
    )
    items = [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "one two")]
    actual = collect_by_id(
        flag_contamination(
            make_dirty_corpus(spark, texts), create_local_df(spark, items, ITEM_SCHEMA)
        )
    )
    matches = {1: (2, len(prefix), len(prefix + reworded)), 2: (0, 0, len(item) - 1)}
    contaminated = {
        doc_id: (True, 2, [(None, *match), (7, *match)])
        for doc_id, match in matches.items()
    }
    assert actual == dict.fromkeys(texts, (False, 0, [])) | contaminated


def test_empty_inputs_report_no_contamination(spark):
    items_df = create_local_df(spark, [(1, generate_text(1, 9))], ITEM_SCHEMA)
    empty_items_df = create_local_df(spark, [], ITEM_SCHEMA)
    assert flag_contamination(make_corpus(spark, {}), items_df).collect() == []
    assert flag_contamination(
        make_corpus(spark, {1: "text"}), empty_items_df
    ).collect() == [(1, False, 0, [])]
