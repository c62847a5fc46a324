"""Check word splitting, tokenization, sampling, salted joins and components against references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowcast import session
from rowcast.llm import tokenizing
from rowcast.llm.components import connected_components
from rowcast.llm.corpus import sample_labelled_documents, deduplicate_by_key
from rowcast.llm.joins import join_group_aggregates
from rowcast.llm.tokenizing import Vocabulary
from rowcast.llm.words import normalised_words, spaced_words
from rowcast.llm.workers import iter_chunk_slices
from rowcast.reports import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, plain_words, generate_text

SPACES = [*" \n\t\r\v\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}", "  "]
FRAGMENTS = [*SPACES, *"\x00.,!'%<|aZé1²Ωя日😀", "'s", "<|endoftext|>", "eightlet"]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> list[list]:
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


def words_between_spaces(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())


@pytest.mark.parametrize(
    ("split", "plain"),
    [(normalised_words, plain_words), (spaced_words, words_between_spaces)],
)
@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_words_match_reference_and_hash_one_to_one(split, plain, texts):
    words = split(pa.array(["skipped", *texts])[1:])
    decoded = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert as_lists(decoded, words.offsets) == [plain(text) for text in texts]
    assert (
        len(set(zip(decoded, words.hashes)))
        == len(set(decoded))
        == len(set(words.hashes))
    )


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert as_lists(*encoded) == [[*plain_ids(text), 2] for text in texts]


def test_bypassing_pre_tokenizer_preserves_token_ids(vocabulary, plain_ids):
    text = " ".join(f"a{chr(code_point)}b" for code_point in range(0x21, 0x500))
    assert as_lists(*vocabulary.encode(pa.array([text]))) == [[*plain_ids(text), 2]]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_is_correct_when_cache_is_full(monkeypatch, file_name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 700)
    definition = Vocabulary.load(file_name, 0).definition
    encoder = tokenizing._Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for seed in (0, 1, 2, 3, 0, 3):
        texts = [generate_text(seed, 50), "", EDGE_CASE_TEXTS[-3]]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert as_lists(*encoder.encode(pa.array(texts))) == expected


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["abc", "", "x" * 50, "de", "fghi", ""])
    assert [len(texts[chunk]) for chunk in iter_chunk_slices(texts, max_bytes=5)] == [
        3,
        1,
        2,
    ]


def test_deduplicate_by_key_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 7),
        (1, "b", 8),
        (1, None, 9),
        (2, None, 1),
        (2, None, 1),
        (None, "c", 0),
    ]
    df = create_local_df(spark, rows, "doc_id long, text string, row int")
    assert sorted(deduplicate_by_key(df).collect()) == [(1, "b", 8), (2, None, 1)]


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = make_corpus(spark, {doc_id: f"{doc_id:010d}" for doc_id in range(100)})
    labels = docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS label")
    row_limited = sorted(sample_labelled_documents(docs, labels, 20, 10_000).collect())
    byte_limited = sorted(
        sample_labelled_documents(
            docs.repartition(5), labels.union(labels), 20, 75
        ).collect()
    )
    assert len(row_limited) == 20
    assert byte_limited == row_limited[:7]


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(900).selectExpr("id", "if(id < 800, 0, id) AS key")
    agg_df = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    with session.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts_df = (
            join_group_aggregates(df, agg_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 900
    assert max(partition_sizes) < 450


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 160))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (500, None)]
    result_df = connected_components(
        create_local_df(spark, edges, "x long, y long").coalesce(2)
    )
    expected = [(-2, -3), (-1, -3), *((node, 0) for node in range(1, 40))]
    assert sorted(result_df.collect()) == [
        *expected,
        *((node, 100) for node in range(101, 160)),
    ]
