"""Score text quality using ordinal regression with a cumulative logit link.

A single weight vector over hashed features gives each text a latent quality score. Increasing
thresholds divide that scale into grades: P(grade >= g) = sigmoid(quality - threshold of g)
(McCullagh, "Regression Models for Ordinal Data", 1980). Unlike those of separate classifiers, these
probabilities are monotonic in the grade, and one model can filter a corpus at any grade.

The features cover words, separators, word shapes and repetition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowcast.llm import ragged
from rowcast.llm.corpus import sample_labelled_documents
from rowcast.llm.fitting import SavedArrays, SparseRows, minimise, sigmoid
from rowcast.llm.words import (
    Words,
    ngram_hashes,
    leading_bytes,
    mix64,
    normalised_words,
)
from rowcast.llm.workers import map_texts, apply_text_udf

MAX_GRADES = 100

_GAP_BYTES = 4
_LONG_WORD = 24
_PHRASE_WORDS = 3
_CAPITAL_LEVELS = 8


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. The sample is capped at ``max_rows`` texts and ``max_bytes`` in total.

    The model has ``2 ** hash_bits`` weights. ``shrinkage`` is the L2 regularisation strength: the
    penalty on half the sum of squared weights, in units of one text's log loss.
    """

    max_rows: int = 8_000
    max_bytes: int = 24 * 2**20
    hash_bits: int = 17
    shrinkage: float = 0.02


@dataclass(frozen=True)
class QualityModel(SavedArrays):
    """Ascending grades, ascending thresholds for all but the lowest, and hashed feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(
        self,
        docs: DataFrame,
        min_grade: float,
        output: str = "quality",
        text: str = "text",
    ) -> DataFrame:
        """Score each row's full text and add a struct column with its ``expected_grade``, most
        likely ``grade`` (ties go to the lower one), and ``tail_probability``, the probability of
        a grade of at least ``min_grade``.

        Null text is scored as an empty string. Ids are ignored, so duplicate rows are kept. An
        existing ``output`` column is replaced, others are preserved, and empty input gives no rows.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            names = ["expected_grade", "grade", "tail_probability"]
            if len(self.grades) == 0:
                return pa.StructArray.from_arrays(
                    [pa.nulls(len(texts), pa.float64())] * 3, names
                )
            probs = self.probabilities(texts)
            tail = probs[:, self.grades >= min_grade].sum(axis=1).clip(0, 1)
            arrays = [
                (probs * self.grades).sum(axis=1),
                self.grades[probs.argmax(axis=1)],
                tail,
            ]
            return pa.StructArray.from_arrays(arrays, names)

        schema = "expected_grade double, grade double, tail_probability double"
        return docs.withColumn(
            output, apply_text_udf(docs.sparkSession, score_batch, schema, text)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        quality = hashed_features(texts, len(self.weights)).times(self.weights)
        return -np.diff(
            sigmoid(quality[:, None] - _pad_thresholds(self.thresholds)), axis=1
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a quality model on ``ratings`` (doc_id, grade), where a higher grade is better.

    Null and non-finite grades are ignored, and a document with multiple ratings gets the highest.
    With only one distinct grade, the model always predicts it. With none, all outputs are null.
    """
    labels = ratings.selectExpr("doc_id", "double(grade) AS label")
    finite_labels = labels.filter("abs(label) < double('inf')")
    sample = sample_labelled_documents(
        docs, finite_labels, config.max_rows, config.max_bytes
    )
    n_weights = 2**config.hash_bits

    def extract_features(batch: pa.RecordBatch) -> dict:
        features = hashed_features(batch["text"], n_weights)
        offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        return {
            "draw": batch["draw"],
            "label": batch["label"],
            "slots": ragged.to_lists(features.columns.astype(np.int32), offsets),
            "amounts": ragged.to_lists(features.values, offsets),
        }

    schema = "draw long, label double, slots array<int>, amounts array<float>"
    examples = map_texts(sample, extract_features, schema).toArrow().sort_by("draw")
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise ValueError(
            f"There are more than {MAX_GRADES} grades; round the ratings first."
        )
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(1))
    cols, offsets = ragged.from_lists(examples["slots"])
    values, _ = ragged.from_lists(examples["amounts"])
    features = SparseRows(
        len(levels), ragged.parent_indices(offsets), cols.astype(np.int64), values
    )
    return QualityModel(
        grades, *fit_ordinal(features, levels, n_weights, config.shrinkage)
    )


def fit_ordinal(
    features: SparseRows, levels: np.ndarray, n_weights: int, shrinkage: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood for levels 0, 1, 2 and so on.

    The gaps between thresholds are optimised in log space, which keeps the thresholds ordered.
    """

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [params[n_weights], *np.exp(params[n_weights + 1 :].clip(max=30))]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_weights]
        thresholds = unpack_thresholds(params)
        quality = features.times(weights)
        edges = _pad_thresholds(thresholds)
        lo_margin = quality - edges[levels]
        hi_margin = edges[levels + 1] - quality
        # Write the difference of two sigmoids as a product to avoid catastrophic cancellation.
        factor = -np.expm1(-np.diff(edges))[levels]
        loss = (
            np.logaddexp(0, -lo_margin) + np.logaddexp(0, -hi_margin) - np.log(factor)
        ).sum()
        grad_lo = sigmoid(-lo_margin) + 1 / factor - 1
        grad_hi = -sigmoid(-hi_margin) - 1 / factor + 1
        grad_weights = (
            features.column_sums(-grad_lo - grad_hi, n_weights) + shrinkage * weights
        )
        grad_thresholds = (
            np.bincount(levels, grad_lo)[1:] + np.bincount(levels, grad_hi)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return loss + shrinkage * (weights @ weights) / 2, np.append(
            grad_weights, grad_gaps
        )

    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    logits = np.log(cdf / (1 - cdf))
    initial_params = np.concatenate(
        [np.zeros(n_weights), logits[:1], np.log(np.diff(logits))]
    )
    fitted_params = minimise(objective, initial_params, max_steps=100)
    return unpack_thresholds(fitted_params), fitted_params[:n_weights]


def hashed_features(texts: pa.Array, n_buckets: int) -> SparseRows:
    """Return length-normalised features: sqrt(count / word count) per text and hash bucket."""
    words = normalised_words(texts)
    text_no = ragged.parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    next_start = np.minimum(np.roll(words.starts, -1), words.byte_offsets[text_no + 1])
    next_start[-1:] = words.byte_offsets[text_no[-1:] + 1]
    gaps = leading_bytes(
        words.data, words.ends, (next_start - words.ends).clip(0, _GAP_BYTES)
    )
    repeated_phrase_rows = text_no[_find_repeated_phrases(words, text_no)]
    repeated_word_rows = text_no[1:][
        (np.diff(words.hashes) == 0) & (np.diff(text_no) == 0)
    ]
    feature_groups = [
        (text_no, words.hashes),
        (text_no, gaps),
        (text_no, np.minimum(words.ends - words.starts, _LONG_WORD)),
        (text_no, _capital_levels(texts)[text_no]),
        (repeated_phrase_rows, np.zeros_like(repeated_phrase_rows)),
        (repeated_word_rows, np.zeros_like(repeated_word_rows)),
        (np.arange(len(texts)), np.frexp(n_words)[1]),
    ]
    flat_indices = [
        row * n_buckets
        + (mix64(mix64(key.astype(np.uint64)) + salt) % n_buckets).view(np.int64)
        for salt, (row, key) in enumerate(feature_groups)
    ]
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, cols = np.divmod(unique_indices, n_buckets)
    values = np.sqrt(counts / np.maximum(n_words, 1)[rows], dtype=np.float32)
    return SparseRows(len(texts), rows, cols, values)


def _find_repeated_phrases(words: Words, text_no: np.ndarray) -> np.ndarray:
    """Return the starting word index of all but one occurrence of each n-gram in each text."""
    ngrams = ngram_hashes(words.hashes, _PHRASE_WORDS)
    starts = np.flatnonzero(text_no[: len(ngrams)] == text_no[_PHRASE_WORDS - 1 :])
    keys = ngrams[starts] + text_no[starts].view(np.uint64)
    order = np.argsort(keys)
    return starts[order[1:][np.diff(keys[order]) == 0]]


def _capital_levels(texts: pa.Array) -> np.ndarray:
    """Return the binned fraction of each text's bytes that are uppercase ASCII letters."""
    data, offsets = ragged.from_texts(texts)
    uppercase_idx = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    n_uppercase = np.diff(np.searchsorted(uppercase_idx, offsets))
    return n_uppercase * _CAPITAL_LEVELS // np.maximum(np.diff(offsets), 1)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])
