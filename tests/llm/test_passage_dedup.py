"""Test that duplicate lines, paragraphs and passages are removed and all other text is preserved."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowcast.llm.passage_dedup import Units, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    plain_words,
    generate_text,
    make_dirty_corpus,
)

PASSAGE = generate_text(1, 60) + "."


def drop_duplicate_lines(texts: dict, doc_order: list[int]) -> dict[int, str]:
    seen, deduped_texts = set(), {}
    for doc_id in doc_order:
        deduped_texts[doc_id] = ""
        for line in texts[doc_id].splitlines(keepends=True):
            words = tuple(plain_words(line))
            deduped_texts[doc_id] += "" if words in seen else line
            seen.add(words)
    return deduped_texts


def test_removes_duplicates_and_reports_original_offsets(spark):
    long_text = generate_text(9, 40_000)
    texts = EDGE_CASE_TEXTS | {
        1: f"{generate_text(2, 30)}\n{PASSAGE}\n{generate_text(3, 30)}",
        2: f"😀 {generate_text(4, 30)}\n{PASSAGE.upper().replace(' ', '  ')}\n{generate_text(5, 30)}",
        3: f"{generate_text(6, 30)} {PASSAGE} {generate_text(7, 30)}",
        4: f"Short.\n{generate_text(8, 25)}\nShort.",
        5: f"Short.\n{generate_text(8, 25)}\nShort.",
        6: f"{long_text}\n{long_text}",
        7: f"Short.\n{generate_text(10, 30)}",
        8: f"{generate_text(11, 30)}: {PASSAGE}\nThe end.",
        9: f"* * *\n\n{generate_text(12, 30)}. |\n\n\n{generate_text(13, 30)}. ",
    }
    actual = collect_by_id(remove_repeated_passages(make_dirty_corpus(spark, texts)))
    assert actual.keys() == texts.keys()
    for doc_id in [*EDGE_CASE_TEXTS, 1, 4, 7, 9]:
        assert actual[doc_id] == (texts[doc_id], 0, [])
    assert actual[2][0] == f"😀 {generate_text(4, 30)}\n{generate_text(5, 30)}"
    ((start, end),) = actual[3][2]
    assert texts[3][start:end] in PASSAGE + " " and end - start > 0.75 * len(PASSAGE)
    assert actual[5][0] == ""
    assert actual[6][0] == f"{long_text}\n"
    assert actual[8][0].startswith(f"{generate_text(11, 30)}: ") and actual[8][
        0
    ].endswith("\nThe end.")
    assert len(plain_words(actual[8][0])) <= 30 + 7 + 7 + 2
    for doc_id in (2, 3, 5, 6, 8):
        text, n_removed, spans = actual[doc_id]
        remaining_chars = list(texts[doc_id])
        for start, end in reversed(spans):
            del remaining_chars[start:end]
        assert (
            "".join(remaining_chars),
            len(texts[doc_id]) - len(remaining_chars),
        ) == (text, n_removed)


@pytest.mark.usefixtures("nothing_is_small")
def test_keeps_first_occurrence_of_each_line_in_rank_order(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, 4) + "\n" for seed in [*range(60), *[0] * 30]]
    texts = {doc_id: "".join(rng.choices(lines, k=5)) for doc_id in range(40)}
    docs_df = make_corpus(spark, texts).withColumn(
        "trust", F.expr("nullif(doc_id % 3, 0)")
    )
    deduped_df = remove_repeated_passages(
        docs_df, Units(min_words=1, inside=False), rank="trust"
    )
    doc_order = sorted(texts, key=lambda doc_id: doc_id % 3 or 3)
    assert dict(deduped_df.select("doc_id", "text").collect()) == drop_duplicate_lines(
        texts, doc_order
    )


def test_detects_unpunctuated_duplicate_passage_within_line(spark):
    prefix, suffix, passage = (
        " ".join(plain_words(generate_text(seed, 60))) for seed in range(3)
    )
    texts = {
        1: f"{generate_text(3, 9)} {passage} {generate_text(4, 9)}",
        2: f"{prefix} {passage} {suffix}",
    }
    actual = collect_by_id(remove_repeated_passages(make_corpus(spark, texts)))
    assert actual[1][0] == texts[1]
    assert actual[2][0].startswith(prefix) and actual[2][0].endswith(suffix)
    assert actual[2][1] > 0.7 * len(passage)


def test_inline_removal_keeps_newline_and_at_most_seven_words_per_side(spark):
    passages = {seed: plain_words(generate_text(seed, 27 + seed)) for seed in range(40)}
    texts = {
        seed: f"a{seed} {'; '.join(words)} b{seed}" for seed, words in passages.items()
    }
    texts |= {
        100 + seed: f"c{seed} {' '.join(words)}\nd" for seed, words in passages.items()
    }
    actual = collect_by_id(remove_repeated_passages(make_corpus(spark, texts)))
    for seed, words in passages.items():
        text, _, ((start, end),) = actual[100 + seed]
        assert " ".join(words[7:-7]) in texts[100 + seed][start:end]
        assert text.startswith(f"c{seed} ") and text.endswith("\nd")
        assert actual[seed][0] == texts[seed]


@pytest.mark.parametrize("units", [Units(), Units(min_words=2), Units("paragraph", 5)])
def test_segmentation_is_independent_of_batching(units):
    texts = [
        generate_text(seed, seed % 50).replace(". ", "\n" * (seed % 3))
        for seed in range(150)
    ]
    batched = pa.table(units.find(pa.array(texts))).to_pylist()
    unbatched = [
        unit | {"text_no": text_no}
        for text_no, text in enumerate(texts)
        for unit in pa.table(units.find(pa.array([text]))).to_pylist()
    ]
    assert batched == unbatched


def test_deduplicates_short_lines_that_reach_frequency_threshold(spark):
    frequent_lines = [generate_text(100, 3)] * 8 + [generate_text(101, 10)] * 3
    lines = (
        frequent_lines
        + [generate_text(102, 3)] * 7
        + [generate_text(103, 10)] * 2
        + ["Yes."] * 30
    )
    texts = {i: f"a{i}\n{line}\nb{i}" for i, line in enumerate(lines)}
    expected_changes = {
        i: f"a{i}\nb{i}"
        for i, line in enumerate(frequent_lines)
        if line in frequent_lines[:i]
    }
    deduped_df = remove_repeated_passages(make_corpus(spark, texts))
    assert (
        dict(deduped_df.select("doc_id", "text").collect()) == texts | expected_changes
    )


def test_deduplicates_short_documents_but_keeps_matching_lines(spark):
    texts = {1: "Yes.\nNo.", 2: "Yes.", 3: "Yes.", 4: "Yes.\nNo.", 5: "Yes.\nMaybe."}
    deduped_df = remove_repeated_passages(make_corpus(spark, texts))
    assert dict(deduped_df.select("doc_id", "text").collect()) == texts | {3: "", 4: ""}


def test_paragraph_mode_only_removes_whole_duplicate_paragraphs(spark):
    texts = {1: "a b\nc d\n\ne f", 2: "a b\nx y\n \nA B C D\n\n\nz z"}
    units = Units("paragraph", min_words=1, inside=False)
    assert (
        collect_by_id(remove_repeated_passages(make_corpus(spark, texts), units))[2][0]
        == "a b\nx y\n \nz z"
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, {})).collect() == []
