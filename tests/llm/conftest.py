"""Shared Spark configuration and tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from rowcast.llm import joins
from rowcast.llm.tokenizing import Vocabulary
from rowcast.session import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions_and_small_batches(spark):
    batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": "4096"}
    with settings(spark, {"spark.sql.shuffle.partitions": "3"} | batch_conf):
        yield


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins to force the salted join path used for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that gets a full text's token IDs directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
