"""Encode texts with the tokenizers library, caching the token ids of each distinct word."""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowcast.llm import ragged
from rowcast.llm.words import byte_membership_mask, span_hashes

# Maximum number of token ids cached per Python worker. A full cache takes about 25 MB.
MAX_REMEMBERED_IDS = 3_000_000

# Bytes of text encoded at a time. Larger chunks have a smaller share of distinct pieces.
ENCODING_BYTES = 2 * 2**20

ID_TYPE = np.dtype("<u4")

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# UTF-8 lead bytes of non-ASCII characters, excluding the four that can start whitespace.
_NON_SPACE_LEAD_BYTES = bytes(set(range(0xC2, 0xF5)) - {0xC2, 0xE1, 0xE2, 0xE3})
_TRAILING_PUNCTUATION = b".,;:!?%&$#*\n"
# A run of Latin, Greek or Cyrillic letters, which the pre-tokenizer would not split any further.
_SINGLE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the token id appended to the end of every document."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The definition is serialized with the tasks, so executors do not need a copy of the file.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        token_ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """Splits texts into pieces, encodes each distinct piece once, and reassembles the token ids.

    A byte-level tokenizer never merges across the space before a word, or between a letter or digit
    and following punctuation, so texts are split at those boundaries. Other tokenizers receive each
    text unsplit. The first pieces seen, which include the frequent ones, are cached by 64-bit hash.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(self._tokenizer)
        self._keys = np.empty(0, np.uint64)
        # The (start, length) span in ``_ids`` for each of the sorted cache keys.
        self._places = np.empty((2, 0), np.int32)
        self._ids = np.empty(MAX_REMEMBERED_IDS, ID_TYPE)
        self._n_remembered = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = ragged.from_texts(texts)
        boundaries = self._piece_edges(data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        encoded = pieces.dictionary_encode()
        starts, lengths = self._places_of(encoded.dictionary).take(
            encoded.indices.to_numpy(), axis=1
        )
        offsets = ragged.lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return self._ids.take(ragged.concat_ranges(starts, lengths)), offsets

    def _piece_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            left, right = data[:-1], data[1:]
            is_boundary[:-2] = (left == ord(" ")) & byte_membership_mask(
                right, _ALPHANUMERIC + _NON_SPACE_LEAD_BYTES
            )
            is_boundary[1:-1] |= byte_membership_mask(
                left, _ALPHANUMERIC
            ) & byte_membership_mask(right, _TRAILING_PUNCTUATION)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _places_of(self, pieces: pa.Array) -> np.ndarray:
        """Return each distinct piece's span in ``_ids``. The next call may invalidate the spans."""
        data, offsets = ragged.from_texts(pieces)
        keys = span_hashes(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(keys)
        keys = keys[order]
        slots = np.searchsorted(self._keys, keys)
        is_cached = slots < len(self._keys)
        is_cached[is_cached] = self._keys[slots[is_cached]] == keys[is_cached]

        token_ids, lengths = self._asked(pieces.take(order[~is_cached]))
        starts = self._n_remembered + ragged.lengths_to_offsets(lengths)
        if starts[-1] > len(self._ids):
            self._ids = np.append(self._ids, token_ids)
        self._ids[starts[0] : starts[-1]] = token_ids
        new_spans = np.stack([starts[:-1], lengths])

        spans = np.empty((2, len(keys)), np.int32)
        spans[:, order[is_cached]] = self._places[:, slots[is_cached]]
        spans[:, order[~is_cached]] = new_spans
        if starts[-1] <= MAX_REMEMBERED_IDS:
            self._keys = np.insert(self._keys, slots[~is_cached], keys[~is_cached])
            self._places = np.stack(
                [
                    np.insert(old, slots[~is_cached], new)
                    for old, new in zip(self._places, new_spans)
                ]
            )
            self._n_remembered = starts[-1]
        return spans

    def _asked(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run the tokenizer on ``pieces`` and return the flattened ids and the count per piece."""
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        ids_per_piece = []
        is_single_word = pc.match_substring_regex(pieces, _SINGLE_WORD)
        for piece, is_word in zip(
            np.array(pieces), np.array(is_single_word) & self._by_word
        ):
            if is_word:
                byte_level_text = (
                    piece.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
                ids_per_piece.append(
                    [token.id for token in model.tokenize(byte_level_text)]
                )
            else:
                ids_per_piece.append(
                    tokenizer.encode(piece, add_special_tokens=False).ids
                )
        token_ids = np.fromiter(chain.from_iterable(ids_per_piece), ID_TYPE)
        return token_ids, np.fromiter(map(len, ids_per_piece), np.int64)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    return (
        pre_tokenizer_config["type"] == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and all(
            token.content.startswith(("<", "["))
            and not (token.lstrip or token.rstrip or token.single_word)
            and not set(token.content.encode()) & set(b" " + _TRAILING_PUNCTUATION)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
