"""Small test corpora. All texts are synthetic."""

import random
import unicodedata
from collections.abc import Mapping
from itertools import groupby

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.reports import create_local_df

Texts = Mapping[int, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "col count digest lines rank row salt score shingle start a.b".split()
)

EDGE_CASE_TEXTS = {
    -(2**63): None,
    -7: "",
    -6: " \t\n\r\n",
    -5: "?!",
    -4: "one",
    -3: "naïve İstanbul ẞ 😀 日本語の文。 x y \x00 z",
    2**63 - 1: "w" * 5000,
}


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words, distinct for each seed."""
    rng = random.Random(seed)
    letters = "abdeéfgiklmnoprstuü"
    words = (
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def make_corpus(spark: SparkSession, texts: Texts) -> DataFrame:
    return create_local_df(spark, texts.items(), "doc_id long, text string").coalesce(2)


def make_dirty_corpus(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a corpus from ``texts``, adding null IDs, duplicate rows and conflicting columns."""
    non_empty_rows = [(doc_id, text) for doc_id, text in texts.items() if text]
    dirty_rows = [
        (None, non_empty_rows[0][1]),
        (None, None),
        *non_empty_rows[:2],
        (non_empty_rows[-1][0], None),
    ]
    df = create_local_df(
        spark, [*dirty_rows, *reversed(texts.items())], "doc_id long, text string"
    )
    return df.coalesce(3).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows), "a document has several rows"
    return {row[0]: row[1:] for row in rows}


def plain_words(text: str | None) -> list[str]:
    """Tokenize into lowercase runs of letters, marks and digits, with one token per ideograph."""
    lowered = (char.lower()[0] for char in text or "")
    spaced = "".join(
        f" {char} " if 0x3040 <= ord(char) < 0xA000 else char for char in lowered
    )
    runs = groupby(spaced, lambda char: unicodedata.category(char)[0] in "LMN")
    return ["".join(run) for is_word, run in runs if is_word]


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt mid-batch to force a retry."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("made-up failure")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)
