"""Detect benchmark contamination in a corpus using word-level approximate matching.

An item may differ from a passage by up to k word insertions, deletions or substitutions. By the
pigeonhole principle, splitting it into k + 1 pieces leaves at least one that matches exactly. The
corpus is therefore searched for exact pieces, and the text around each hit is verified with Myers'
bit-parallel edit distance (1999). No match within the tolerance is missed. Word comparison ignores
case, punctuation and whitespace.

The corpus is never shuffled. Items are broadcast in size-limited blocks, with one corpus scan per
block.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.llm import ragged
from rowcast.llm.corpus import documents
from rowcast.llm.joins import join_by_doc_id
from rowcast.llm.words import HashLookup, Words, ngram_hashes, normalised_words
from rowcast.llm.workers import map_texts, sanitise_text
from rowcast.operators.bounded import checkpoint_and_measure

BLOCK_BYTES = 8 * 2**20

# If a piece matches exactly, so does its prefix, and this many words are selective enough.
_MAX_PIECE_WORDS = 8


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds: an item of n words may match with up to ``floor(rate * n)`` edits.

    Items shorter than ``min_words`` words are skipped because they would match by chance.
    """

    rate: float = 0.2
    min_words: int = 8

    def __post_init__(self):
        if not 0 <= self.rate < 1 or self.min_words < 1:
            raise ValueError(
                "The rate must be from 0 to below 1, and an item must have a word."
            )

    def edits(self, n_words: np.ndarray) -> np.ndarray:
        rate = Fraction(self.rate).limit_denominator()
        return n_words * rate.numerator // rate.denominator


def find_contamination(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return (doc_id, item_id, distance, start, end) for each benchmark item found in a document.

    ``items`` has an integer ``item_id`` column and a ``text`` column. ``distance`` is the edit
    distance of the closest passage, with ties going to the first. ``start`` (inclusive) and ``end``
    (exclusive) are its zero-based character offsets in the document. Null and empty texts never
    match on either side. Identical item rows are deduplicated; items with a null or repeated id
    are still searched.

    Documents with a null id are dropped, duplicate ids keep their greatest text, and other columns
    are ignored. An empty corpus or benchmark produces an empty result.
    """
    docs = documents(docs)
    items = items.select(
        F.col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    items, _, n_bytes = checkpoint_and_measure(items)
    n_blocks = max(math.ceil(n_bytes / BLOCK_BYTES), 1)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union,
        (_scan_for_matches(docs, _PieceIndex(block, tolerance)) for block in blocks),
    )


def flag_contamination(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Summarise ``find_contamination`` for every document: (doc_id, contaminated, n_items, leaks)."""
    match_struct = F.struct("item_id", "distance", "start", "end")
    matches_by_doc = (
        find_contamination(docs, items, tolerance)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(match_struct)).alias("leaks"))
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return join_by_doc_id(doc_ids, matches_by_doc).selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(array_size(leaks), 0) AS n_items",
        "coalesce(leaks, array()) AS leaks",
    )


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers' algorithm, which stores a column of the distance matrix as two bit vectors: the rows
    with a vertical delta of +1 (``v_pos``) and those with a delta of -1 (``v_neg``).
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    end = 0
    for position, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < min_distance:
            min_distance, end = distance, position
    return min_distance, end


class _PieceIndex:
    """An index of the piece hashes for one block of benchmark items, grouped by piece length."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = normalised_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self._hashes = words.hashes
        self._offsets = words.offsets
        self._lengths = np.diff(words.offsets)
        self._edits = tolerance.edits(self._lengths)
        strides = self._lengths // (self._edits + 1)
        widths = np.minimum(strides, _MAX_PIECE_WORDS) * (
            self._lengths >= tolerance.min_words
        )
        self._pieces = {}
        for width in set(widths.tolist()) - {0}:
            n_pieces = (self._edits + 1) * (widths == width)
            item = np.repeat(np.arange(len(widths)), n_pieces)
            piece_offsets = ragged.concat_ranges(0, n_pieces) * strides[item]
            keys = ngram_hashes(words.hashes, width)[
                words.offsets[item] + piece_offsets
            ]
            order = np.argsort(keys)
            self._pieces[width] = (
                HashLookup(keys[order]),
                item[order],
                piece_offsets[order],
            )

    def matches(self, words: Words) -> np.ndarray:
        """Return the best matches as (text index, item index, distance, first word, last word)."""
        best = {}
        for text_idx, item, begin, end in self._windows(words):
            pattern = self._hashes[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            window = words.hashes[begin:end].tolist()
            if (
                sum(map(set(window).__contains__, pattern))
                < len(pattern) - self._edits[item]
            ):
                continue
            distance, stop = find_closest_match(pattern, window)
            if distance < best.get((text_idx, item), [self._edits[item] + 1])[0]:
                _, length = find_closest_match(pattern[::-1], window[:stop][::-1])
                best[text_idx, item] = distance, begin + stop - length, begin + stop - 1
        return np.array(
            [(*key, *match) for key, match in best.items()], np.int64
        ).reshape(-1, 5)

    def _windows(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate windows as (text index, item index, begin, end), merging overlaps."""
        for width, (lookup, items, piece_offsets) in self._pieces.items():
            position, piece = lookup.find(ngram_hashes(words.hashes, width))
            text_idx = np.searchsorted(words.offsets, position, "right") - 1
            hits = np.stack([position - piece_offsets[piece], items[piece], text_idx])
            aligned_start, item, text_idx = hits[:, np.lexsort(hits)]
            begin = np.maximum(
                aligned_start - self._edits[item], words.offsets[text_idx]
            )
            max_end = aligned_start + self._lengths[item] + self._edits[item]
            end = np.minimum(max_end, words.offsets[text_idx + 1])
            is_start = np.ones(len(item), bool)
            is_start[1:] = (
                (np.diff(text_idx) != 0) | (np.diff(item) != 0) | (begin[1:] > end[:-1])
            )
            yield from zip(
                text_idx[is_start],
                item[is_start],
                begin[is_start],
                end[np.roll(is_start, -1)],
            )


def _scan_for_matches(docs: DataFrame, index: _PieceIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_batch(batch: pa.RecordBatch) -> dict:
        words = normalised_words(batch["text"])
        text_idx, item, distance, first, last = broadcast_index.value.matches(words).T
        start, end = words.characters(
            text_idx, np.stack([words.starts[first], words.ends[last]])
        )
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "item_id": broadcast_index.value.item_ids.take(item),
            "distance": distance,
            "start": start,
            "end": end,
        }

    return map_texts(
        docs,
        search_batch,
        "doc_id long, item_id long, distance int, start int, end int",
    )
