"""Write a tokenized corpus to Arrow stream files and read it back.

The token ids of all documents are concatenated in ascending ``doc_id`` order and packed into
fixed-length sequences. The output folder contains one file per ``doc_id`` range and a Parquet
``manifest`` that lists the files. Each file is an Arrow IPC stream with one row per sequence:

    input_ids        fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask   fixed-size list of booleans, false for the padding at the end of a file
    doc_ids          ids of the documents that start in this sequence
    doc_offsets      start offsets of those documents within the sequence

Files are uncompressed, so memory-mapping one gives zero-copy access to any sequence. Each task
attempt writes to a unique file name, and only attempts that Spark commits appear in the manifest.
Unlisted files are orphans from lost executors and are never read.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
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
from rowcast.operators.ordering import running_totals
from rowcast.session import materialize_to_parquet
from rowcast.sources.storage import Storage

_FILE_STATS_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, n_sequences long"
)
_MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, first_token long, first_sequence long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize all documents into ``folder``, which must not exist, and return the manifest.

    A null or empty text is written as just the end-of-document token, and a long text spans as many
    sequences as needed. One file is written per shuffle partition. Tasks encode text in small
    chunks, regardless of the file size.

    Rows with a null id are dropped, and rows that share an id are deduplicated by keeping the
    maximum text. Other columns are ignored. An empty corpus produces an empty manifest.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    if storage.exists(""):
        raise FileExistsError(f"{folder} exists already.")
    folder_uri = storage.uri()
    id_type = pa.uint16() if vocabulary.largest_id() < 2**16 else pa.uint32()
    build_batch = make_batch_builder(_FILE_STATS_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, ENCODING_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        first_doc_id = first_chunk["doc_id"][0].as_py()
        name = f"tokens-{first_doc_id:020d}-{uuid.uuid4().hex}.arrows"
        with _SequenceWriter(
            folder_uri, name, id_type, sequence_length, vocabulary.end_id
        ) as writer:
            for chunk in chain([first_chunk], chunks):
                writer.append(
                    chunk["doc_id"].to_numpy(), *vocabulary.encode(chunk["text"])
                )
        file_stats = {"file": name, "first_doc_id": first_doc_id} | writer.counts
        yield build_batch({column: [value] for column, value in file_stats.items()})

    prepare_workers(spark)
    file_stats_df = (
        documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("text", sanitise_text())
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    series_df = file_stats_df.withColumn("series", F.lit(0))
    totals_df = running_totals(
        series_df, ["series"], ["first_doc_id"], ["n_tokens", "n_sequences"]
    )
    manifest_df = totals_df.selectExpr(
        *file_stats_df.columns,
        "n_tokens_so_far - n_tokens AS first_token",
        "n_sequences_so_far - n_sequences AS first_sequence",
    )
    return materialize_to_parquet(manifest_df, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: name, first document id, counts, and token and sequence offsets."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files as one row per document: (doc_id, start, n_tokens, token_ids).

    ``start`` is the total token count of all earlier documents, excluding padding. ``token_ids``
    holds the document's token ids as little-endian unsigned 32-bit integers.
    """
    folder_uri = Storage(spark, folder).uri()
    build_batch = make_batch_builder(_DOCUMENT_SCHEMA)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["first_token"]
            for doc_ids, token_arrays in _iter_stored_documents(
                folder_uri, entry["file"]
            ):
                offsets = start + ragged.lengths_to_offsets(
                    [len(ids) for ids in token_arrays]
                )
                start = offsets[-1]
                yield build_batch(
                    {
                        "doc_id": doc_ids,
                        "start": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": [ids.tobytes() for ids in token_arrays],
                    }
                )

    prepare_workers(spark)
    manifest_df = read_manifest(spark, folder)
    per_file_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "first_token"
    )
    return per_file_df.mapInArrow(read_files, _DOCUMENT_SCHEMA)


class SequenceFile:
    """Random-access reader for the sequences in a local token file, for training data loaders."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._first_rows = ragged.lengths_to_offsets(
            [len(batch) for batch in self._batches]
        ).tolist()

    def __len__(self) -> int:
        return self._first_rows[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        index = range(len(self))[index]
        batch_idx = bisect_right(self._first_rows, index) - 1
        batch = self._batches[batch_idx]
        row = index - self._first_rows[batch_idx]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class _SequenceWriter(AbstractContextManager):
    """Appends documents to a file, buffering token ids until they fill a sequence."""

    def __init__(
        self, folder: str, name: str, id_type: pa.DataType, length: int, pad_id: int
    ):
        self._length, self._pad_id = length, pad_id
        self._ids = np.empty(0, id_type.to_pandas_dtype())
        self._doc_ids = self._doc_starts = np.empty(0, np.int64)
        self.counts = dict.fromkeys(["n_documents", "n_tokens", "n_sequences"], 0)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(id_type, length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )
        filesystem, path = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path)
        self._file = filesystem.open_output_stream(f"{path}/{name}")
        self._stream = pa.ipc.new_stream(self._file, self._schema)

    def append(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._doc_ids = np.append(self._doc_ids, doc_ids)
        self._doc_starts = np.append(self._doc_starts, len(self._ids) + offsets[:-1])
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))
        self.counts["n_documents"] += len(doc_ids)
        self.counts["n_tokens"] += len(token_ids)
        self._write(len(self._ids) // self._length)

    def __exit__(self, exc_type, *exc_details) -> None:
        with self._file:
            if exc_type is None:
                self._write(min(len(self._ids), 1))
                self._stream.close()

    def _write(self, n_sequences: int) -> None:
        if n_sequences == 0:
            return
        size = n_sequences * self._length
        token_ids = self._ids[:size]
        n_doc_starts = np.searchsorted(self._doc_starts, size)
        padding = (0, size - len(token_ids))
        padded_ids = np.pad(token_ids, padding, constant_values=self._pad_id)
        attention_mask = np.pad(np.ones(len(token_ids), bool), padding)
        doc_rows, doc_offsets = np.divmod(self._doc_starts[:n_doc_starts], self._length)
        row_offsets = np.searchsorted(doc_rows, np.arange(n_sequences + 1))
        columns = [
            pa.FixedSizeListArray.from_arrays(padded_ids, self._length),
            pa.FixedSizeListArray.from_arrays(attention_mask, self._length),
            ragged.to_lists(self._doc_ids[:n_doc_starts], row_offsets),
            ragged.to_lists(doc_offsets.astype(np.int32), row_offsets),
        ]
        self._stream.write_batch(pa.record_batch(columns, self._schema))
        self.counts["n_sequences"] += n_sequences
        self._ids, self._doc_ids = self._ids[size:], self._doc_ids[n_doc_starts:]
        self._doc_starts = self._doc_starts[n_doc_starts:] - size


def _iter_stored_documents(
    folder: str, name: str
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield the ids and token arrays of a file's completed documents, batch by batch."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    current_doc_id, current_parts = None, []
    with filesystem.open_input_stream(f"{path}/{name}") as file:
        for batch in pa.ipc.open_stream(file):
            n_tokens = pc.sum(batch["attention_mask"].flatten()).as_py()
            token_ids = (
                batch["input_ids"].flatten().to_numpy()[:n_tokens].astype(ID_TYPE)
            )
            doc_offsets, row_offsets = ragged.from_lists(batch["doc_offsets"])
            starts = (
                ragged.parent_indices(row_offsets) * batch["input_ids"].type.list_size
                + doc_offsets
            )
            continuation, *new_doc_parts = np.split(token_ids, starts)
            current_parts.append(continuation)
            completed_doc_ids, completed_tokens = [], []
            for doc_id, part in zip(
                batch["doc_ids"].flatten().to_pylist(), new_doc_parts
            ):
                if current_doc_id is not None:
                    completed_doc_ids.append(current_doc_id)
                    completed_tokens.append(np.concatenate(current_parts))
                current_doc_id, current_parts = doc_id, [part]
            yield completed_doc_ids, completed_tokens
    yield [current_doc_id], [np.concatenate(current_parts)]
