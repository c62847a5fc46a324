"""Test winnowing-based line deduplication against a brute-force comparison of all line runs."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowcast.llm.line_dedup import (
    compute_fingerprints,
    remove_repeated_runs,
    strip_repeated_runs,
)
from tests.compare import physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    plain_words,
    generate_text,
    make_dirty_corpus,
)


def brute_force_line_dedup(
    texts: dict, run_length: int, min_words: int = 8
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r\f\v")
        ]
        removed = set()
        for n_lines in range(1, run_length + 1):
            for indices in zip(
                *(non_blank_indices[shift:] for shift in range(n_lines))
            ):
                run = tuple(lines[i].strip(" \t\r\f\v") for i in indices)
                if (
                    n_lines == run_length
                    or len(plain_words(" ".join(run))) >= min_words
                ):
                    removed.update(indices if run in seen else ())
                    seen.add(run)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id] = deduped_text, len(lines), len(removed), sorted(removed)
    return results


def random_texts(lines: list[str]) -> dict[int, str]:
    rng = random.Random(len(lines))
    return {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(1, 25)))
        for doc_id in range(50)
    }


def test_matches_brute_force_on_edge_cases_and_random_texts(spark):
    texts = EDGE_CASE_TEXTS | random_texts([*"abcdefgh", "", " a\r", "A", "é'\\"])
    texts |= {60: "same\n" * 9, 61: "\n".join(str(i % 9000) for i in range(20_000))}
    assert collect_by_id(
        remove_repeated_runs(make_dirty_corpus(spark, texts))
    ) == brute_force_line_dedup(texts, 3)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(("gram", "window"), [(1, 1), (3, 4)])
def test_matches_brute_force_with_custom_windows_and_salted_joins(spark, gram, window):
    texts = random_texts(["a", "b", "c", ""])
    deduped_df = remove_repeated_runs(make_corpus(spark, texts), gram, window)
    assert collect_by_id(deduped_df) == brute_force_line_dedup(texts, gram + window - 1)


@pytest.mark.parametrize("sizes", [[60], [30, 30], [59, 1]], ids=str)
def test_removes_duplicate_one_or_two_line_passages_but_keeps_short_repeats(
    spark, sizes
):
    passage = "\n".join(
        generate_text(seed, n_words) for seed, n_words in enumerate(sizes)
    )
    texts = {1: passage, 2: passage, 3: f"Yes.\na\n{passage}\nb", 4: "Yes.\nc"}
    expected = {1: (passage,), 3: ("Yes.\na\nb",), 4: (texts[4],)}
    docs_df = make_corpus(spark, texts)
    assert collect_by_id(
        remove_repeated_runs(docs_df).select("doc_id", "text")
    ) == expected | {2: ("",)}
    assert (
        collect_by_id(corpus_pipeline.drop_repeated_lines(spark, docs_df, ""))
        == expected
    )


def test_removes_duplicate_lines_of_at_least_eight_words_in_any_script(spark):
    lines = [
        "a b c d e f g",
        "é,b c-d e f g 8",
        "日本語の文です。",
        "日本語の長文です。",
        "- " * 9,
    ]
    texts = {doc_id: f"{line}\n{line}" for doc_id, line in enumerate(lines)}
    modified_df = remove_repeated_runs(make_corpus(spark, texts)).where("n_removed > 0")
    assert collect_by_id(modified_df) == {
        doc_id: (lines[doc_id], 2, 1, [1]) for doc_id in (1, 3)
    }


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(("gram", "window", "min_words"), [(2, 2, 8), (3, 4, 12)])
def test_matches_brute_force_on_mixed_line_lengths(spark, gram, window, min_words):
    texts = random_texts(
        ["", "* * *", *(generate_text(n, n) for n in (1, 2, 3, 4, 5, 7, 8, 12))]
    )
    deduped_df = remove_repeated_runs(
        make_corpus(spark, texts), gram, window, min_words
    )
    assert collect_by_id(deduped_df) == brute_force_line_dedup(
        texts, gram + window - 1, min_words
    )


def test_winnowing_fingerprints_every_window_without_python_udfs_or_shuffle(spark):
    fingerprints_df = compute_fingerprints(
        make_corpus(spark, {1: "\n".join(map(str, range(2000)))}), gram=2, window=7
    )
    positions = sorted(row.position for row in fingerprints_df.collect())
    assert max(next_pos - pos for pos, next_pos in zip(positions, positions[1:])) <= 7
    assert len(positions) == pytest.approx(2000 * 2 / 8, rel=0.1)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(fingerprints_df))


def test_strip_repeated_runs_preserves_schema_and_drops_emptied_documents(spark):
    texts = {1: "a\nb\nc", 2: "a\n\nb\nc\n", 3: "a\nb\nc\nnéw", 4: "", 5: None}
    docs_df = make_dirty_corpus(spark, texts).withColumn("n_chars", F.lit(-1))
    stripped_df = strip_repeated_runs(docs_df, length_column="n_chars")
    assert stripped_df.dtypes == docs_df.dtypes
    expected = {1: (texts[1], -1), 3: ("néw", 3), 4: ("", -1), 5: (None, -1)}
    assert collect_by_id(stripped_df) == {
        doc_id: (text, *CONFLICTING_COLUMNS, n)
        for doc_id, (text, n) in expected.items()
    }


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_runs(make_corpus(spark, {})).collect() == []
