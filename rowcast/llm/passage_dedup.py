"""Deduplicate lines, paragraphs and passages across a corpus.

Texts are split into units. A unit's digest covers only its words, so case, punctuation and spacing
are ignored. Units are grouped by digest across the corpus, each group keeps its first occurrence by
rank, and the duplicates are removed from the original texts by offset.

A full unit has at least ``min_words`` words to avoid chance matches: a shorter line or paragraph is
hashed together with its neighbours. Quoted passages often start and end mid-line. To detect those
too, an extra unit starts at each word with the minimum hash in a sliding window of eight
(winnowing). Every occurrence of a passage selects the same anchor words, so at most seven of its
words remain at either end.

Boilerplate is often shorter. A line or paragraph of at least ``min_short_words`` words is therefore
also a unit on its own, and its duplicates are removed once they total ``min_words`` words. A whole
text shorter than a full unit is also compared with other whole texts, where one duplicate suffices.
"""

import re
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rowcast.functions.sqltext import quoted
from rowcast.llm import ragged
from rowcast.llm.corpus import deduplicate_by_key
from rowcast.llm.joins import join_by_doc_id, join_group_aggregates
from rowcast.llm.words import Words, mix64, normalised_words
from rowcast.llm.workers import map_texts

_ANCHOR_WINDOW = 8
_BLANK_LINES = re.compile(rb"\n(?:[ \t\r]*+\n)++")


@dataclass(frozen=True)
class Units:
    """Splits texts into lines or paragraphs and, with ``inside``, into passages within them."""

    level: Literal["line", "paragraph"] = "line"
    min_words: int = 20
    inside: bool = True
    min_short_words: int = 3

    def __post_init__(self):
        if (
            self.level not in ("line", "paragraph")
            or min(self.min_words, self.min_short_words) < 1
        ):
            raise ValueError("Units are lines or paragraphs of at least one word.")

    def find(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each unit's ``text_no``, ``start`` and ``end`` character offsets, and ``digest``.

        ``min_copies`` is the number of duplicates required before they are removed.
        """
        words = normalised_words(texts)
        breaks = self._breaks(words)
        spans = [self._closed_at(breaks, words), self._opened_at(breaks, words)]
        spans.append(self._short(breaks, words, self.min_short_words))
        if self.inside and len(words.hashes) >= _ANCHOR_WINDOW:
            spans.append(self._anchored(words))
        short_texts = self._short(words.byte_offsets, words, 1)
        start, end = np.concatenate([short_texts, *spans], axis=1)
        is_whole = np.arange(len(start)) < len(short_texts[0])
        text_no = np.searchsorted(words.byte_offsets, start, "right") - 1
        in_bounds = end <= words.byte_offsets[text_no + 1]
        text_no, start, end, is_whole = (
            arr[in_bounds] for arr in (text_no, start, end, is_whole)
        )

        # Merge spans that cover the same words and differ only in the surrounding symbols.
        first, last = (np.searchsorted(words.starts, offset) for offset in (start, end))
        keys = np.stack([is_whole, last, first])
        order = np.lexsort(keys)
        heads = np.flatnonzero(np.diff(keys[:, order], prepend=-1).any(axis=0))
        start = np.minimum.reduceat(start[order], heads)
        end = np.maximum.reduceat(end[order], heads)
        text_no, first, last, is_whole = (
            a[order[heads]] for a in (text_no, first, last, is_whole)
        )

        word_slices = map(slice, first.tolist(), last.tolist())
        contents = map(memoryview(words.hashes).__getitem__, word_slices)
        digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64, len(first))
        # Rehash short whole texts so they do not match a line with the same words.
        digests[is_whole] = mix64(digests[is_whole])
        min_copies = np.where(
            is_whole, 1, np.ceil(self.min_words / (last - first))
        ).astype(np.int32)
        start, end = words.characters(text_no, np.stack([start, end]))
        positions = {"text_no": text_no, "start": start, "end": end}
        return positions | {"digest": digests.view(np.int64), "min_copies": min_copies}

    def _breaks(self, words: Words) -> np.ndarray:
        if self.level == "line":
            breaks = np.flatnonzero(words.data == ord("\n")) + 1
        else:
            matches = _BLANK_LINES.finditer(words.data.tobytes())
            breaks = np.fromiter((match.end() for match in matches), np.int64)
        return np.sort(np.append(breaks, words.byte_offsets))

    def _short(
        self, breaks: np.ndarray, words: Words, min_len: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return spans between adjacent breaks with ``min_len`` to ``min_words - 1`` words."""
        n_words = np.diff(np.searchsorted(words.starts, breaks))
        is_short = (n_words >= min_len) & (n_words < self.min_words)
        return breaks[:-1][is_short], breaks[1:][is_short]

    def _anchored(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return spans of ``min_words`` words anchored at each window's minimum-hash words.

        Each span extends to the start of the following word or the end of the text.
        """
        windows = sliding_window_view(words.hashes, _ANCHOR_WINDOW).T
        min_hashes = reduce(np.minimum, windows)
        is_anchor = np.zeros(len(words.hashes), bool)
        text_no = ragged.parent_indices(words.offsets)
        in_bounds = text_no[: len(min_hashes)] == text_no[_ANCHOR_WINDOW - 1 :]
        for shift, hashes in enumerate(windows):
            is_anchor[shift : shift + len(min_hashes)] |= (
                hashes == min_hashes
            ) & in_bounds
        anchors = np.flatnonzero(
            is_anchor[: max(len(is_anchor) - self.min_words + 1, 0)]
        )
        text_end = words.byte_offsets[
            np.searchsorted(words.offsets, anchors + self.min_words)
        ]
        next_start = np.append(words.starts, len(words.data))[anchors + self.min_words]
        return words.starts[anchors], np.minimum(next_start, text_end)

    def _closed_at(
        self, breaks: np.ndarray, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest break-aligned full unit that ends at each break."""
        n_before = np.searchsorted(words.starts, breaks)
        start_idx = np.searchsorted(n_before, n_before - self.min_words, "right") - 1
        return breaks[start_idx[start_idx >= 0]], breaks[start_idx >= 0]

    def _opened_at(
        self, breaks: np.ndarray, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        n_before = np.searchsorted(words.starts, breaks)
        end_idx = np.searchsorted(n_before, n_before + self.min_words)
        return breaks[end_idx < len(breaks)], breaks[end_idx[end_idx < len(breaks)]]


def remove_repeated_passages(
    docs: DataFrame, units: Units = Units(), rank: str | None = None
) -> DataFrame:
    """Remove duplicate passages and return (doc_id, text, n_removed_chars, removed_spans).

    The result has one row per document. The first occurrence of a passage is kept, ordered by the
    numeric column ``rank`` (ascending, nulls last), then ``doc_id``, then position in the text.
    ``removed_spans`` lists the removed (start, end) ranges as zero-based, end-exclusive character
    offsets into the original text. All other text is preserved. Null texts and texts without words
    are unchanged; a duplicate of any other whole document, however short, becomes an empty string.
    Text that repeats in a loop within one document is reduced to about one repetition.

    Rows with a null id are dropped, and duplicate ids keep the maximum text. Other columns are
    ignored, and an empty corpus returns no rows.
    """
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    key_schema = "doc_id long"
    sort_key = F.col("doc_id")
    if rank is not None:
        columns.append(
            F.expr(f"coalesce(double({quoted(rank)}), double('nan')) AS rank")
        )
        key_schema = f"{key_schema}, rank double"
        sort_key = F.struct("rank", "doc_id")
    docs = deduplicate_by_key(docs.select(*columns))

    def find_units(batch: pa.RecordBatch) -> dict:
        unit_cols = units.find(batch["text"])
        text_no = unit_cols.pop("text_no")
        doc_keys = batch.drop_columns("text").take(text_no)
        is_repeat = _repeated_unit_mask(text_no, unit_cols["digest"])
        return unit_cols | dict(
            zip(doc_keys.column_names, doc_keys.columns), own_repeat=is_repeat
        )

    schema = f"{key_schema}, start int, end int, digest long, min_copies int, own_repeat boolean"
    occurrences = map_texts(docs, find_units, schema)
    repeated = (
        occurrences.groupBy("digest")
        .agg(
            F.min(sort_key).alias("keeper"),
            F.count("*").alias("n_rows"),
            F.min("min_copies").alias("min_copies"),
        )
        .filter("n_rows > min_copies")
        .drop("min_copies")
    )
    duplicates = join_group_aggregates(
        occurrences.drop("min_copies"), repeated, "digest"
    ).filter(F.col("own_repeat") | (sort_key > F.col("keeper")))
    return _remove_spans(
        join_by_doc_id(docs.select("doc_id", "text"), _merge_spans(duplicates))
    )


def _repeated_unit_mask(text_no: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Flag units that duplicate an earlier one in the same text. Input must be in text order."""
    order = np.argsort(digests, kind="stable")
    is_repeat = np.zeros(len(digests), bool)
    is_repeat[order[1:]] = (np.diff(digests[order]) == 0) & (
        np.diff(text_no[order]) == 0
    )
    return is_repeat


def _merge_spans(units: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent units into sorted ``spans``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        units.select(
            "doc_id", "start", "end", (F.col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("span_no", F.count_if("after_gap").over(running_window))
        .groupBy("doc_id", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(docs: DataFrame) -> DataFrame:
    # Keep the trailing newline of a span that starts mid-line, or two lines would be merged.
    keep_newline = """span.start > 0 AND substring(text, span.start, 1) != '\n'
        AND substring(text, span.end, 1) = '\n'"""
    spans = f"""transform(coalesce(spans, array()),
        span -> named_struct('start', span.start, 'end', span.end - int({keep_newline})))"""
    prev_end = "coalesce(get(removed_spans, {} - 1).end, 0)"
    segments = f"""transform(removed_spans, (span, i) ->
        substring(text, {prev_end.format("i")} + 1, span.start - {prev_end.format("i")}))"""
    suffix = f"substring(text, {prev_end.format('size(removed_spans)')} + 1)"
    # Exploding a one-element array stops Spark from re-evaluating the expression at each use.
    with_spans = docs.selectExpr(
        "doc_id", "text", f"explode(array({spans})) AS removed_spans"
    )
    return with_spans.selectExpr(
        "doc_id",
        f"if(size(removed_spans) = 0, text, array_join({segments}, '') || {suffix}) AS text",
        "aggregate(removed_spans, 0, (n, span) -> n + span.end - span.start) AS n_removed_chars",
        "removed_spans",
    )
