"""Language identification with a byte-level bidirectional GRU.

Each text is lowercased and split into consecutive windows, which are processed in batches. The
network predicts language probabilities for every byte, and these are averaged over the text. A
multilingual text is therefore assigned its dominant language, with a lower score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.llm import ragged
from rowcast.llm.corpus import deduplicate_by_key
from rowcast.llm.fitting import SavedArrays
from rowcast.llm.gru import PADDING, ByteGru
from rowcast.llm.workers import map_texts, apply_text_udf
from rowcast.operators.bounded import collect_bounded
from rowcast.operators.ordering import top_k

UNDETERMINED = "und"
MAX_LANGUAGES = 512
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling settings and hyperparameters for training the language classifier.

    Training samples at most ``max_rows`` documents, with an equal quota per language. Each document
    contributes ``n_excerpts`` evenly spaced excerpts of ``excerpt_bytes`` bytes, and each step
    trains on ``batch_size`` excerpts. More languages need more hidden units and more steps.
    """

    max_rows: int = 8_000
    n_excerpts: int = 8
    excerpt_bytes: int = 48
    n_hidden: int = 8
    n_steps: int = 400
    batch_size: int = 96
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel(ByteGru, SavedArrays):
    """A trained language classifier whose class labels index the sorted ``languages`` array."""

    languages: np.ndarray

    def predict(
        self, docs: DataFrame, output: str = "language", text: str = "text"
    ) -> DataFrame:
        """Add a struct column with the most likely ``lang`` of each full text and its ``score``.

        Ties resolve to the first language in sort order. Null texts and texts without letters get
        ``und`` with a score of 0, as does every text if the model has no languages. Ids are ignored
        and rows are not deduplicated. An existing ``output`` column is overwritten, and all other
        columns are preserved. Empty input returns no rows.
        """
        schema = "lang string, score double"
        prediction = apply_text_udf(docs.sparkSession, self._likeliest, schema, text)
        return docs.withColumn(output, prediction)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities of each text, averaged over its bytes."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, windows in _windows(texts):
            np.add.at(totals, text_idx, self.label(windows).sum(axis=0).T)
        return totals / totals.sum(axis=1, keepdims=True).clip(min=0.5)

    def by_position(self, text: str) -> np.ndarray:
        """Return the language probabilities at each byte of the lowercased text."""
        batch_probs = [
            self.label(windows).transpose(2, 0, 1)[windows.T != PADDING]
            for _, windows in _windows(pa.array([text]))
        ]
        return np.concatenate([np.empty((0, len(self.languages))), *batch_probs])

    def _likeliest(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if len(self.languages):
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            scores[:, 1:] = self.probabilities(texts) * has_letter[:, None]
        predicted_langs = pa.array([UNDETERMINED, *self.languages.tolist()]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, scores.max(axis=1)], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a classifier on labelled (doc_id, text, lang) rows that contain at least one letter.

    Training is deterministic and does not depend on how the input is partitioned.
    """
    typed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "string(lang) AS lang"
    )
    labelled_docs = deduplicate_by_key(typed_docs.filter("lang IS NOT NULL"))
    languages = collect_bounded(
        labelled_docs.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    rows_per_language = max(config.max_rows // max(len(languages), 1), 1)
    hashed_ids = labelled_docs.select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("draw")
    )
    # Spark only applies rank limits up to 1000 before the shuffle, so split languages into strata.
    n_strata = -(-rows_per_language // 1000)
    stratified_ids = hashed_ids.withColumn("stratum", F.pmod("draw", F.lit(n_strata)))
    sampled_ids = top_k(
        stratified_ids,
        ["lang", "stratum"],
        ["draw"],
        rows_per_language // n_strata,
        "place",
    )
    sample = labelled_docs.join(F.broadcast(sampled_ids.select("doc_id")), "doc_id")

    def extract_excerpts(batch: pa.RecordBatch) -> dict:
        batch = batch.filter(pc.match_substring_regex(batch["text"], _LETTER))
        data, offsets = ragged.from_texts(pc.utf8_lower(batch["text"]))
        max_starts = (np.diff(offsets) - config.excerpt_bytes).clip(min=0)
        relative_positions = (np.arange(config.n_excerpts) + 0.5) / config.n_excerpts
        starts = offsets[:-1, None] + np.outer(max_starts, relative_positions).astype(
            np.int64
        )
        ends = np.repeat(offsets[1:], config.n_excerpts)
        symbols = _extract_padded_windows(
            data, starts.ravel(), ends, config.excerpt_bytes
        ).T.ravel()
        lengths = np.full(len(batch), config.n_excerpts * config.excerpt_bytes)
        excerpts = ragged.to_lists(symbols, ragged.lengths_to_offsets(lengths))
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "excerpts": excerpts}

    schema = "doc_id long, lang string, excerpts array<short>"
    return _train_network(
        map_texts(sample, extract_excerpts, schema).toArrow().sort_by("doc_id"), config
    )


def _train_network(examples: pa.Table, config: LanguageTrainingConfig) -> LanguageModel:
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), str), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    network = ByteGru.untrained(config.n_hidden, len(languages), rng)
    if len(languages) > 1:
        windows = (
            ragged.from_lists(examples["excerpts"])[0]
            .reshape(-1, config.excerpt_bytes)
            .T
        )
        labels = np.repeat(labels, config.n_excerpts)
        balanced_weights = 1 / (len(languages) * np.bincount(labels)[labels])
        batches = rng.choice(
            len(labels), (config.n_steps, config.batch_size), p=balanced_weights
        )
        network.train(windows, labels, batches, config.learning_rate)
    return LanguageModel(*network.parameters(), languages)


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split lowercased texts into byte windows and yield (text indices, windows) batches."""
    data, offsets = ragged.from_texts(pc.utf8_lower(texts))
    n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), n_windows)
    starts = offsets[text_idx] + WINDOW_BYTES * ragged.concat_ranges(0, n_windows)
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        yield text_idx[batch], _extract_padded_windows(
            data, starts[batch], offsets[text_idx[batch] + 1], WINDOW_BYTES
        )


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
