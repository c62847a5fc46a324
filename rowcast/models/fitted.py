"""Shared types for linear and logistic regression: designs, penalties, models and metrics."""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rowcast.functions.sqltext import quoted
from rowcast.models.terms import CATEGORY, INTERCEPT, NUMBER, LinearModels
from rowcast.operators.encoding import Features
from rowcast.reports import Report, create_local_df

SAVED_MODEL_SCHEMA = "model_name string, kind string, feature string, category string, code int, weight double"

Parts = Sequence[Hashable]


class Penalty(NamedTuple):
    """An elastic-net penalty on standardised weights, parameterised as in MLlib."""

    reg_param: float = 0.0
    elastic_net_param: float = 0.0

    def strengths(self, label_std: float = 1.0) -> tuple[float, float]:
        """Return the L1 and L2 strengths. For least squares, L2 is divided by ``label_std``."""
        l1 = self.reg_param * self.elastic_net_param
        return l1, (self.reg_param - l1) / label_std

    def cost(self, scaled_weights: np.ndarray, label_std: float = 1.0) -> float:
        l1, l2 = self.strengths(label_std)
        return float(
            l1 * np.abs(scaled_weights).sum()
            + l2 * (scaled_weights @ scaled_weights) / 2
        )


class Term(NamedTuple):
    feature: str
    category: str | None = None

    @property
    def name(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )


@dataclass(frozen=True)
class Design:
    """Feature columns and the learned values of each categorical column, ordered by code."""

    features: Features
    categories: Mapping[str, tuple[str, ...]]

    @cached_property
    def terms(self) -> list[Term]:
        """Numeric terms followed by one-hot terms, dropping each column's last category."""
        return [Term(column) for column in self.features.numeric] + [
            Term(column, category)
            for column in self.features.categorical
            for category in self.categories[column][:-1]
        ]


@dataclass(frozen=True, eq=False)
class FittedModel:
    """An intercept and one weight per design term, on the original feature scale.

    ``objective`` is the final penalised loss. A model fitted on empty input has no intercept and
    predicts null. ``is_unique`` is false if the optimal weights are not unique.
    """

    design: Design
    penalty: Penalty
    intercept: float | None
    weights: np.ndarray
    objective: float | None
    is_unique: bool = True

    @classmethod
    def constant(
        cls, design: Design, penalty: Penalty, intercept: float | None
    ) -> "FittedModel":
        """Create a constant fallback model for empty or single-class training data."""
        return cls(
            design,
            penalty,
            intercept,
            np.zeros(len(design.terms)),
            None,
            is_unique=False,
        )

    def coefficients(self) -> Report:
        names = [INTERCEPT, *(term.name for term in self.design.terms)]
        rows = list(zip(names, [self.intercept, *self.weights.tolist()], strict=True))
        return Report(
            "term string, coefficient double", [] if self.intercept is None else rows
        )

    def term_table(self, spark: SparkSession, name: str = "model") -> DataFrame:
        return create_local_df(spark, self.term_rows(name), SAVED_MODEL_SCHEMA)

    def term_rows(self, name: str = "model") -> list[tuple]:
        """Serialise the model as term rows for ``LinearModels``, including category codes.

        Baseline categories are included with weight 0 to preserve the full encoding.
        """
        weights = dict(zip(self.design.terms, self.weights.tolist(), strict=True))
        rows = [(name, INTERCEPT, INTERCEPT, "", None, self.intercept)]
        for column in self.design.features.numeric:
            rows.append((name, NUMBER, column, "", None, weights[Term(column)]))
        for column, categories in self.design.categories.items():
            for code, value in enumerate(categories):
                rows.append(
                    (
                        name,
                        CATEGORY,
                        column,
                        value,
                        code,
                        weights.get((column, value), 0.0),
                    )
                )
        return [] if self.intercept is None else rows

    def score(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the linear predictor: a prediction for least squares, log-odds for logistic."""
        return score_with_terms(df, self.term_rows(), output)

    def save(self, spark: SparkSession, folder: str, name: str = "model") -> None:
        """Write the weights and category codes to a new Parquet directory."""
        self.term_table(spark, name).coalesce(1).write.parquet(folder)


def score_with_terms(
    df: DataFrame, terms: Sequence[Sequence], output: str
) -> DataFrame:
    """Score ``df`` using one model's ``term_rows``. The score is null if ``terms`` is empty."""
    if not terms:
        return df.selectExpr("*", f"double(NULL) AS {quoted(output)}")
    model = LinearModels(create_local_df(df.sparkSession, terms, SAVED_MODEL_SCHEMA))
    return model.score(df, output).drop("model_name")


def load_model(spark: SparkSession, folder: str) -> LinearModels:
    """Load a model written by ``FittedModel.save`` for scoring."""
    return LinearModels(spark.read.schema(SAVED_MODEL_SCHEMA).parquet(folder))


class RegressionScores(NamedTuple):
    n_rows: int
    mse: float | None = None
    r2: float | None = None

    @property
    def rmse(self) -> float | None:
        return None if self.mse is None else math.sqrt(self.mse)


class Confusion(NamedTuple):
    """A binary confusion matrix. Recall and precision treat label 1 as the positive class."""

    true_negatives: int = 0
    false_positives: int = 0
    false_negatives: int = 0
    true_positives: int = 0

    @property
    def n_rows(self) -> int:
        return sum(self)

    @property
    def accuracy(self) -> float | None:
        return _safe_divide(self.true_negatives + self.true_positives, self.n_rows)

    @property
    def recall(self) -> float | None:
        return _safe_divide(
            self.true_positives, self.true_positives + self.false_negatives
        )

    @property
    def precision(self) -> float | None:
        return _safe_divide(
            self.true_positives, self.true_positives + self.false_positives
        )

    @property
    def r2(self) -> float | None:
        """R2 of the 0/1 predictions. It ranks models in the same order as accuracy."""
        n_positives = self.true_positives + self.false_negatives
        n_errors = self.false_positives + self.false_negatives
        unexplained = _safe_divide(
            n_errors * self.n_rows, n_positives * (self.n_rows - n_positives)
        )
        return None if unexplained is None else 1 - unexplained

    def rates(self) -> Report:
        """Report the true- and false-positive rates with each label as the positive class."""
        rows = []
        for label, matrix in enumerate([Confusion(*reversed(self)), self]):
            n_negatives = matrix.false_positives + matrix.true_negatives
            rows.append(
                (
                    label,
                    matrix.recall,
                    _safe_divide(matrix.false_positives, n_negatives),
                )
            )
        return Report(
            "label int, true_positive_rate double, false_positive_rate double", rows
        )

    def counts(self) -> Report:
        """Report the row count for each observed (label, prediction) pair."""
        rows = [
            (cell // 2, cell % 2, n_rows) for cell, n_rows in enumerate(self) if n_rows
        ]
        return Report("label int, prediction int, n_rows bigint", rows)


def _safe_divide(numerator: int, denominator: int) -> float | None:
    return numerator / denominator if denominator else None


class Trainer(Protocol):
    """Fits and evaluates models on data with feature, ``label`` and ``part`` columns.

    A part is any non-null subset key, such as a train/test split, fold or month. Methods use only
    the parts passed to them, so rows in parts that are never requested may have missing values.
    """

    def row_counts(self) -> dict[Hashable, int]:
        """Return the number of rows in each part."""

    def design(self, parts: Parts) -> Design:
        """Learn the categorical encoding from the given parts."""

    def fit(
        self,
        design: Design,
        parts: Parts,
        penalties: Sequence[Penalty],
        near: FittedModel | None = None,
    ) -> list[FittedModel]:
        """Fit one model per penalty. ``near`` is a similar model that may serve as a warm start."""

    def evaluate(
        self, models: Sequence[FittedModel], parts: Parts
    ) -> list[RegressionScores] | list[Confusion]:
        """Compute evaluation metrics for each model on the given parts."""


class ClassifierTrainer(Trainer, Protocol):
    def areas_under_curve(
        self, models: Sequence[FittedModel], parts: Parts
    ) -> list[float | None]:
        """Return each model's exact ROC AUC, or None if either class is absent."""
