"""A toxicity classifier regularised to reduce bias against identity terms.

The model is a logistic regression on binary features that indicate whether a word or stem is
present or frequent in a text. Toxic examples in labelled data mention some groups more than others,
so a plain classifier learns to flag those identity terms. To counter this, each training text that
mentions a group is paired with counterfactual copies in which the terms are swapped, and any logit
difference within a pair is penalised
(Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.llm import ragged
from rowcast.llm.corpus import sample_labelled_documents
from rowcast.llm.fitting import SavedArrays, SparseRows, minimise, sigmoid
from rowcast.llm.words import HashLookup, Words, leading_bytes, mix64, normalised_words
from rowcast.llm.workers import map_texts, apply_text_udf

# Neutral identity terms by category. Terms in the same row are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("african", "arab", "asian", "black", "european", "hispanic", "latino", "white"),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
)

_STEM_BYTES = range(3, 9)
# A term is frequent in a text if it occurs at least twice, and at least once per this many words.
_FREQUENT_TERM_INTERVAL = 250
# Minimum G statistic for a candidate feature (the critical value at p = 0.01).
_MIN_CHI_SQUARED = 6.63
# The L1 penalty becomes quadratic for weights below this magnitude, to keep it differentiable.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The sample is capped at ``max_rows`` texts and ``max_bytes`` in total.

    The model uses the ``max_cues`` most informative features. ``sparsity`` scales the L1 penalty,
    and ``fairness`` scales the penalty on the squared logit difference when identity terms are
    swapped; both are in units of one text's log loss. Each text that mentions an identity term
    gets ``n_swaps`` counterfactual copies.
    """

    max_rows: int = 20_000
    max_bytes: int = 96 * 2**20
    max_cues: int = 1024
    sparsity: float = 0.1
    fairness: float = 1.0
    n_swaps: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel(SavedArrays):
    """Sorted term hashes and their weights: two per term (present, frequent), then the bias."""

    terms: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, output: str = "score", text: str = "text"
    ) -> DataFrame:
        """Add a column with the probability that each row's full text is toxic.

        A null or empty text is scored as having no features. Ids are ignored, so duplicate rows are
        kept. An existing ``output`` column is replaced, and other columns are preserved. Empty
        input produces empty output.
        """
        return docs.withColumn(output, self.column(docs.sparkSession, text))

    def column(self, spark: SparkSession, text: str = "text") -> Column:
        return apply_text_udf(spark, self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        features = _extract_known_features(normalised_words(texts), self._lookup)
        return pa.array(sigmoid(features.times(self.weights) + self.weights[-1]))

    @cached_property
    def _lookup(self) -> HashLookup:
        return HashLookup(self.terms)


class IdentitySwapper:
    """Replaces each identity term in a text with another term from the same category."""

    def __init__(self, categories: Sequence[Sequence[str]]):
        self._others = {
            term.lower(): [*category[i + 1 :], *category[:i]]
            for category in categories
            for i, term in enumerate(category)
            if len(category) > 1
        }
        sorted_terms = sorted(self._others, key=len, reverse=True)
        self._pattern = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, sorted_terms)) or '(?!)'})\b"
        )
        words = normalised_words(pa.array(sorted_terms, pa.string()))
        self._words = HashLookup(np.unique(words.hashes))

    def mentions(self, words: Words) -> np.ndarray:
        """Return the indices of the texts that contain any word of an identity term."""
        return np.unique(
            ragged.parent_indices(words.offsets)[self._words.find(words.hashes)[0]]
        )

    def swapped(self, text: str, swap_idx: int) -> str:
        """Lowercase ``text`` and swap identity terms. ``swap_idx`` cycles through replacements."""

        def replace_term(match: re.Match) -> str:
            replacements = self._others[match[0]]
            return replacements[swap_idx % len(replacements)]

        return self._pattern.sub(replace_term, text.lower())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (doc_id, label).

    Other labels are ignored, and a document with both labels counts as toxic. If there are no
    labelled documents, the model scores every text 0, so nothing is rejected.
    """
    labels = labels.selectExpr("doc_id", "try_cast(label AS double) AS label")
    sample_df = sample_labelled_documents(
        docs, labels.filter("label IN (0, 1)"), config.max_rows, config.max_bytes
    )
    n_texts, n_toxic = sample_df.agg(F.count("*"), F.sum("label")).first()
    if n_texts == 0:
        return ToxicityModel(np.empty(0, np.uint64), np.array([-np.inf]))
    terms, feature_mask = _select_features(sample_df, n_texts, n_toxic, config.max_cues)
    examples = (
        _examples(sample_df, HashLookup(terms), feature_mask, config)
        .toArrow()
        .sort_by("draw")
    )
    return ToxicityModel(terms, _fit_weights(examples, len(feature_mask), config))


def _iter_term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for whole words, then for their stems of each length."""
    text_idx = ragged.parent_indices(words.offsets)
    lengths = words.ends - words.starts
    prefixes = leading_bytes(words.data, words.starts, lengths)
    yield text_idx, words.hashes
    for n_bytes in _STEM_BYTES:
        word_idx = np.flatnonzero(lengths >= n_bytes)
        yield text_idx[word_idx], mix64(
            prefixes[word_idx] & np.uint64(256**n_bytes - 1)
        )


def _build_term_features(
    words: Words, text_idx: np.ndarray, term_idx: np.ndarray, n_terms: int
) -> SparseRows:
    """Build features from term occurrences. Column 2t flags term t as present, 2t + 1 frequent."""
    pairs, counts = np.unique(text_idx * n_terms + term_idx, return_counts=True)
    text_idx, term_idx = np.divmod(pairs, max(n_terms, 1))
    n_words = np.diff(words.offsets)
    is_frequent = (counts > 1) & (counts * _FREQUENT_TERM_INTERVAL >= n_words[text_idx])
    rows = np.append(text_idx, text_idx[is_frequent])
    return SparseRows(
        len(n_words), rows, np.append(2 * term_idx, 2 * term_idx[is_frequent] + 1)
    )


def _extract_known_features(words: Words, lookup: HashLookup) -> SparseRows:
    occurrences = []
    for text_idx, hashes in _iter_term_hashes(words):
        positions, term_idx = lookup.find(hashes)
        occurrences.append((text_idx[positions], term_idx))
    return _build_term_features(
        words, *np.concatenate(occurrences, axis=1), len(lookup.keys)
    )


def _select_features(
    sample_df: DataFrame, n_texts: int, n_toxic: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top toxicity features by G-test. Return sorted term hashes and a feature mask."""

    def count_features(chunk: pa.RecordBatch) -> dict:
        words = normalised_words(chunk["text"])
        text_idx, hashes = map(np.concatenate, zip(*_iter_term_hashes(words)))
        terms, term_idx = np.unique(hashes, return_inverse=True)
        features = _build_term_features(words, text_idx, term_idx, len(terms))
        text_counts = np.bincount(features.columns)
        feature_idx = np.flatnonzero(text_counts)
        return {
            "term": terms.view(np.int64)[feature_idx // 2],
            "frequent": feature_idx % 2,
            "texts": text_counts[feature_idx],
            "toxic": features.column_sums(chunk["label"].to_numpy(), 0)[feature_idx],
        }

    def log_likelihood(toxic_count: Column, text_count: Column) -> Column:
        class_counts = (toxic_count, text_count - toxic_count)
        return sum(
            F.when(n > 0, n * F.log(n / text_count)).otherwise(0) for n in class_counts
        )

    toxic_count = F.col("toxic")
    text_count = F.col("texts")
    g_stat = 2 * (
        log_likelihood(toxic_count, text_count)
        + log_likelihood(n_toxic - toxic_count, n_texts - text_count)
        - log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    )
    top_features = (
        map_texts(
            sample_df,
            count_features,
            "term long, frequent int, texts long, toxic double",
        )
        .groupBy("term", "frequent")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_count * n_texts > text_count * n_toxic)
            & (g_stat >= _MIN_CHI_SQUARED)
        )
        .orderBy(g_stat.desc(), "term", "frequent")
        .limit(max_features)
        .toArrow()
    )
    terms, term_idx = np.unique(
        top_features["term"].to_numpy().view(np.uint64), return_inverse=True
    )
    feature_mask = np.zeros(2 * len(terms), bool)
    feature_mask[2 * term_idx + top_features["frequent"].to_numpy()] = True
    return terms, feature_mask


def _examples(
    sample_df: DataFrame,
    lookup: HashLookup,
    feature_mask: np.ndarray,
    config: ToxicityTrainingConfig,
) -> DataFrame:
    """Return each text's features and the features gained and lost in each counterfactual."""
    swapper = IdentitySwapper(config.identity_terms)

    def extract_feature_sets(words: Words) -> list[set[int]]:
        features = _extract_known_features(words, lookup)
        selected = feature_mask[features.columns]
        feature_sets = [set() for _ in range(features.n_rows)]
        for row, column in zip(
            features.rows[selected].tolist(), features.columns[selected].tolist()
        ):
            feature_sets[row].add(column)
        return feature_sets

    def build_examples(chunk: pa.RecordBatch) -> dict:
        words = normalised_words(chunk["text"])
        feature_sets = extract_feature_sets(words)
        gained = [[] for _ in feature_sets]
        lost = [[] for _ in feature_sets]
        for row in swapper.mentions(words).tolist():
            text, draw = chunk["text"][row].as_py(), chunk["draw"][row].as_py()
            counterfactuals = [
                swapper.swapped(text, draw + i) for i in range(config.n_swaps)
            ]
            for swapped in extract_feature_sets(
                normalised_words(pa.array(counterfactuals, pa.string()))
            ):
                gained[row].append(sorted(swapped - feature_sets[row]))
                lost[row].append(sorted(feature_sets[row] - swapped))
        feature_columns = {
            "cues": list(map(sorted, feature_sets)),
            "gained": gained,
            "lost": lost,
        }
        return feature_columns | {"draw": chunk["draw"], "label": chunk["label"]}

    diff_schema = "gained array<array<int>>, lost array<array<int>>"
    return map_texts(
        sample_df,
        build_examples,
        f"draw long, label double, cues array<int>, {diff_schema}",
    )


def _fit_weights(
    examples: pa.Table, n_features: int, config: ToxicityTrainingConfig
) -> np.ndarray:
    def to_coo_matrix(lists: pa.ChunkedArray) -> SparseRows:
        columns, offsets = ragged.from_lists(lists)
        return SparseRows(
            len(lists), ragged.parent_indices(offsets), columns.astype(np.int64)
        )

    labels = examples["label"].to_numpy()
    features = to_coo_matrix(examples["cues"])
    gained, lost = (
        to_coo_matrix(pc.list_flatten(examples[name])) for name in ("gained", "lost")
    )
    fairness_coef = config.fairness / max(config.n_swaps, 1)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-1]
        logits = features.times(weights) + parameters[-1]
        errors = sigmoid(logits) - labels
        logit_diffs = gained.times(weights) - lost.times(weights)
        smooth_l1 = np.hypot(weights, _SMOOTHING)
        log_loss = np.logaddexp(0, logits).sum() - logits @ labels
        fairness_grad = gained.column_sums(logit_diffs, n_features) - lost.column_sums(
            logit_diffs, n_features
        )
        weight_grad = (
            features.column_sums(errors, n_features)
            + 2 * fairness_coef * fairness_grad
            + config.sparsity * weights / smooth_l1
        )
        loss = (
            log_loss
            + fairness_coef * logit_diffs @ logit_diffs
            + config.sparsity * smooth_l1.sum()
        )
        return loss, np.append(weight_grad, errors.sum())

    return minimise(objective, np.zeros(n_features + 1))
