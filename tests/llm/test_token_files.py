"""Test that token ids round-trip exactly through token files, via Spark and a training loader."""

import numpy as np
import pyarrow as pa
import pytest

from rowcast.llm.token_files import SequenceFile, read_token_files, write_token_files
from rowcast.llm.tokenizing import Vocabulary
from rowcast.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    make_dirty_corpus,
)

MANY_FILES_AND_BATCHES = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
}


def test_round_trip_and_random_access(spark, vocabulary, plain_ids, tmp_path):
    texts = (
        EDGE_CASE_TEXTS
        | {seed: generate_text(seed, seed % 9) for seed in range(40)}
        | {99: generate_text(0, 30_000)}
    )
    out_dir = tmp_path / "my tokens"
    with settings(spark, MANY_FILES_AND_BATCHES):
        manifest = write_token_files(
            make_dirty_corpus(spark, texts), str(out_dir), vocabulary, 16
        )
    (out_dir / "tokens-left-by-a-lost-task.arrows").write_bytes(b"broken off")

    token_stream, expected = [], {}
    for doc_id, text in sorted(texts.items()):
        ids = [*plain_ids(text), 2]
        expected[doc_id] = len(token_stream), len(ids), np.array(ids, "<u4").tobytes()
        token_stream += ids
    assert collect_by_id(read_token_files(spark, str(out_dir))) == expected

    loaded_ids = []
    n_sequences = 0
    entries = manifest.orderBy("first_token").collect()
    assert len(entries) == 3
    for entry in entries:
        allocated_before = pa.total_allocated_bytes()
        sequences = list(SequenceFile(str(out_dir / entry.file)))
        assert pa.total_allocated_bytes() <= allocated_before
        assert (entry.first_token, entry.first_sequence) == (
            len(loaded_ids),
            n_sequences,
        )
        assert all(
            len(ids) == len(mask) == 16 and not ids.flags.owndata
            for ids, mask in sequences
        )
        assert all(mask.false_count == 0 for _, mask in sequences[:-1])
        loaded_ids += [
            token for ids, mask in sequences for token in ids[np.array(mask)].tolist()
        ]
        n_sequences += len(sequences)
    assert loaded_ids == token_stream


def test_ids_over_16_bits_round_trip_in_unpadded_file(spark, vocabulary, tmp_path):
    large_id_vocab = Vocabulary(vocabulary.definition, 70_000)
    out_dir = f"{tmp_path}/tokens"
    (entry,) = write_token_files(
        make_corpus(spark, {1: None}), out_dir, large_id_vocab, 1
    ).collect()
    ids, mask = SequenceFile(f"{out_dir}/{entry.file}")[-1]
    assert (entry.n_sequences, ids.tolist(), mask.to_pylist()) == (1, [70_000], [True])


def test_empty_corpus_output_is_empty_and_not_overwritten(spark, vocabulary, tmp_path):
    write_token_files(make_corpus(spark, {}), f"{tmp_path}/tokens", vocabulary)
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, {}), f"{tmp_path}/tokens", vocabulary)
