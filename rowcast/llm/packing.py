"""Pack tokenised documents into training sequences of several context sizes.

Each document is split into as many full windows of the largest size as possible, and the remainder
is assigned to the smallest tier that fits it. Tiers are bin-packed from largest to smallest,
longest piece first, and the remaining capacity of each window is filled with the longest pieces
that still fit, from any shorter tier. Finally, the sequences in each tier are sorted by attention
cost and grouped into training steps to balance the load across workers (based on Yao et al.,
"Hierarchical Balance Packing", 2025).

Each input partition is packed independently, in blocks of bounded size, so no tokens are shuffled.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.llm import ragged
from rowcast.llm.corpus import documents
from rowcast.llm.tokenizing import ENCODING_BYTES, ID_TYPE, Vocabulary
from rowcast.llm.workers import (
    make_batch_builder,
    prepare_workers,
    sanitise_text,
    iter_text_chunks,
)

# Tokens a task packs at a time. This covers hundreds of documents, so little padding is needed.
BLOCK_TOKENS = 1_000_000

_SEQUENCES_PER_BATCH = 512
_IDS_PER_PARTITION = 2**32
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id long, context_size int, step_id long, worker int, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{field}: long' for field in _PIECE_FIELDS)}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes and training step dimensions for sequence packing.

    All sequences in a step have the same context size, and each of the ``n_workers`` workers gets
    up to ``worker_tokens`` tokens. With ``close_gaps``, space that no whole piece fits into is
    filled with a prefix of the shortest piece. Otherwise that space is left for padding, and only
    documents longer than the largest context size are split.
    """

    sizes: tuple[int, ...] = (128, 256, 512, 1024)
    n_workers: int = 8
    worker_tokens: int = 4096
    close_gaps: bool = True

    def __post_init__(self):
        if (
            not self.sizes
            or self.sizes[0] < 1
            or list(self.sizes) != sorted(set(self.sizes))
        ):
            raise ValueError("The context sizes must be positive and rising.")
        if self.n_workers < 1 or self.worker_tokens < self.sizes[-1]:
            raise ValueError("A step needs a worker with room for the largest context.")

    def size_for(self, n_tokens: int) -> int:
        return self.sizes[bisect_left(self.sizes, n_tokens)]

    def sequences_per_step(self, size: int) -> int:
        return self.n_workers * (self.worker_tokens // size)


class _Piece(NamedTuple):
    length: int
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[start:end]
        return _Piece(len(ids), self.doc_id, self.start + start, self.doc_tokens, ids)


class _Sequence(NamedTuple):
    attention_cost: int
    token_ids: bytes
    pieces: list[tuple[int, ...]]


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise documents and pack them into training sequences.

    Returns (sequence_id, context_size, step_id, worker, token_ids, pieces) for each sequence.
    ``token_ids`` holds little-endian unsigned 32-bit integers, without padding. ``pieces`` maps
    token ranges back to their source documents. Every token belongs to exactly one piece, and a
    null or empty text produces only the end-of-document token. Ties in piece length are broken by
    document id. The last step of each size in a partition may be incomplete. The output is
    deterministic for the same input partitions, including across task retries.

    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Other columns are ignored. Empty input returns no rows.
    """
    build_batch = make_batch_builder(_SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, ENCODING_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        first_id = first_chunk["partition"][0].as_py() * _IDS_PER_PARTITION
        sequence_ids, rows = count(first_id), []
        steps = _group_into_steps(
            _tokenize_into_blocks(chain([first_chunk], chunks), vocabulary), config
        )
        for step_id, (size, step) in enumerate(steps, first_id):
            if len(rows) >= _SEQUENCES_PER_BATCH:
                yield build_batch(_rows_to_columns(rows))
                rows = []
            for sequence_idx, sequence in enumerate(step):
                worker = _assign_worker(sequence_idx, config.n_workers)
                rows.append((next(sequence_ids), size, step_id, worker, sequence))
        yield build_batch(_rows_to_columns(rows))

    prepare_workers(docs.sparkSession)
    return (
        documents(docs)
        .sortWithinPartitions("doc_id")
        .select(
            "doc_id",
            sanitise_text().alias("text"),
            F.spark_partition_id().alias("partition"),
        )
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own ``token_ids``."""
    itemsize = ID_TYPE.itemsize
    token_ids = f"substring(token_ids, int(piece.offset) * {itemsize} + 1, int(piece.length) * {itemsize})"
    fields = ", ".join(f"piece.{field} AS `{field}`" for field in _PIECE_FIELDS)
    return sequences.selectExpr(
        f"inline(transform(pieces, piece -> struct({fields}, {token_ids} AS token_ids)))",
        *("sequence_id", "context_size", "step_id", "worker"),
    )


def _tokenize_into_blocks(
    chunks: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[list[_Piece]]:
    block, n_tokens = [], 0
    for chunk in chunks:
        token_ids, offsets = vocabulary.encode(chunk["text"])
        for doc_id, tokens in zip(
            chunk["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            block.append(_Piece(len(tokens), doc_id, 0, len(tokens), tokens))
            n_tokens += len(tokens)
            if n_tokens >= BLOCK_TOKENS:
                yield block
                block, n_tokens = [], 0
    yield block


def _windows(
    block: list[_Piece], config: PackingConfig
) -> Iterator[tuple[int, list[_Piece]]]:
    """Bin-pack a block and yield (context size, pieces) for each window, largest size first."""
    max_size, pending = config.sizes[-1], []
    for document in block:
        for start in range(0, document.length, max_size):
            pending.append(document.part(start, start + max_size))
    pending.sort()
    while pending:
        free_space = size = config.size_for(pending[-1].length)
        window = []
        while n_fitting := bisect_right(
            pending, free_space, key=lambda piece: piece.length
        ):
            window.append(pending.pop(n_fitting - 1))
            free_space -= window[-1].length
        if free_space and pending and config.close_gaps:
            shortest = pending.pop(0)
            window.append(shortest.part(0, free_space))
            insort(pending, shortest.part(free_space, shortest.length))
        yield size, window


def _group_into_steps(
    blocks: Iterable[list[_Piece]], config: PackingConfig
) -> Iterator[tuple[int, list[_Sequence]]]:
    """Group sequences into steps by attention cost, carrying leftovers over to the next block."""
    pending = {size: [] for size in config.sizes}
    for block in blocks:
        for size, window in _windows(block, config):
            pending[size].append(_concat_pieces(window))
        for size, sequences in pending.items():
            sequences.sort(key=lambda sequence: sequence.attention_cost)
            step_size = config.sequences_per_step(size)
            while len(sequences) >= step_size:
                yield size, [sequences.pop() for _ in range(step_size)]
    yield from (
        (size, sequences[::-1]) for size, sequences in pending.items() if sequences
    )


def _concat_pieces(window: list[_Piece]) -> _Sequence:
    spans, offset = [], 0
    for piece in window:
        spans.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    attention_cost = sum(piece.length**2 for piece in window)
    return _Sequence(attention_cost, b"".join(piece.ids for piece in window), spans)


def _assign_worker(sequence_idx: int, n_workers: int) -> int:
    """Assign workers round-robin, reversing direction each round to balance attention cost."""
    round_idx, position = divmod(sequence_idx, n_workers)
    return n_workers - 1 - position if round_idx % 2 else position


def _rows_to_columns(rows: list[tuple]) -> dict:
    *metadata_columns, sequences = zip(*rows)
    spans = np.array(
        [span for sequence in sequences for span in sequence.pieces], np.int64
    )
    pieces = pa.StructArray.from_arrays(list(spans.T), _PIECE_FIELDS)
    offsets = ragged.lengths_to_offsets(
        [len(sequence.pieces) for sequence in sequences]
    )
    return dict(
        zip(("sequence_id", "context_size", "step_id", "worker"), metadata_columns)
    ) | {
        "token_ids": [sequence.token_ids for sequence in sequences],
        "pieces": ragged.to_lists(pieces, offsets),
    }
