"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowcast.llm import ragged

# An odd multiplier (2**64 divided by the golden ratio) and the SplitMix64 finaliser multipliers.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
# Unicode has no letters beyond its first four planes.
_LAST_CODE_POINT = 0x3FFFF


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a batch of texts, in order.

    ``data`` holds the lowercased bytes of all texts, and ``byte_offsets`` marks where each text
    starts. ``starts`` and ``ends`` give each word's byte range, and ``offsets`` gives the index of
    each text's first word.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def characters(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within their texts."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        char_offsets = self.byte_offsets - np.searchsorted(
            continuation_idx, self.byte_offsets
        )
        return (
            positions
            - np.searchsorted(continuation_idx, positions)
            - char_offsets[text_idx]
        )


def normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters, marks and digits in any script."""
    data, byte_offsets = ragged.from_texts(pc.utf8_lower(texts))
    is_word_char = _word_character_mask()
    is_word_byte = np.append(is_word_char[:128], np.ones(128, bool)).take(data)
    char_starts, widths, code_points = _decode_non_ascii(data)
    is_separator = ~is_word_char[np.minimum(code_points, _LAST_CODE_POINT)]
    is_word_byte[
        ragged.concat_ranges(char_starts[is_separator], widths[is_separator])
    ] = False
    cjk_starts = char_starts[
        (code_points >= _CJK_CODE_POINTS.start) & (code_points < _CJK_CODE_POINTS.stop)
    ]
    return _words(
        data,
        byte_offsets,
        is_word_byte,
        np.concatenate([byte_offsets, cjk_starts, cjk_starts + 3]),
    )


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    data, byte_offsets = ragged.from_texts(pc.ascii_lower(texts))
    return _words(
        data, byte_offsets, ~byte_membership_mask(data, b" \t\n\v\f\r"), byte_offsets
    )


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words, including those that cross text boundaries."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined_hashes = hashes[:n_ngrams].copy()
    for shift in range(1, ngram_size):
        combined_hashes *= _HASH_STEP
        combined_hashes += hashes[shift : shift + n_ngrams]
    return mix64(combined_hashes)


class HashLookup:
    """Looks up hashes in sorted ``keys``, with a prefilter since most lookups miss."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        n_bits = min(len(keys).bit_length() + 7, 24)
        self._shift = 64 - n_bits
        self._taken = np.zeros(2**n_bits, bool)
        self._taken[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``hashes`` and ``keys`` of every matching pair."""
        candidates = np.flatnonzero(
            self._taken.take((hashes >> self._shift).view(np.int64))
        )
        first_match = np.searchsorted(self.keys, hashes[candidates])
        n_matches = (
            np.searchsorted(self.keys, hashes[candidates], "right") - first_match
        )
        return np.repeat(candidates, n_matches), ragged.concat_ranges(
            first_match, n_matches
        )


def _words(
    data: np.ndarray,
    byte_offsets: np.ndarray,
    is_word_byte: np.ndarray,
    boundaries: np.ndarray,
) -> Words:
    """Build ``Words`` from the runs of word bytes, forcing a split at each of ``boundaries``."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[boundaries] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = span_hashes(data, starts, ends - starts)
    return Words(
        data, byte_offsets, starts, ends, hashes, np.searchsorted(starts, byte_offsets)
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    sums = (
        mix64(leading_bytes(data, starts, lengths))
        + lengths.view(np.uint64) * _HASH_STEP
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * ragged.concat_ranges(1, n_extra_blocks)
    extra_blocks = leading_bytes(
        data, starts[span_idx] + offsets, lengths[span_idx] - offsets
    )
    np.add.at(
        sums,
        span_idx,
        mix64(mix64(extra_blocks) + offsets.view(np.uint64) * _HASH_STEP),
    )
    return mix64(sums)


def _decode_non_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte position, byte length and code point of each non-ASCII character."""
    char_starts = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[char_starts].astype(np.int64)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for byte_idx in (1, 2, 3):
        char_idx = np.flatnonzero(widths > byte_idx)
        code_points[char_idx] = (
            code_points[char_idx] << 6 | data[char_starts[char_idx] + byte_idx] & 0x3F
        )
    return char_starts, widths, code_points


@cache
def _word_character_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(_LAST_CODE_POINT + 1)))
    return np.fromiter((category[0] in "LMN" for category in categories), bool)
