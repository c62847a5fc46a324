"""Trainers for designs with too many categories or numeric features to fit from summary statistics.

These pass sparse vectors to MLlib, which supports any number of terms but rescans the data for each
penalty. Rows are first deduplicated and weighted by count, so the scans cover only distinct rows.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.columns import binarize
from rowcast.functions.sqltext import quoted
from rowcast.models.fitted import (
    Confusion,
    Design,
    FittedModel,
    Parts,
    Penalty,
    RegressionScores,
)
from rowcast.models.terms import LinearModels
from rowcast.operators.encoding import Codebook, Features, assemble_feature_vectors
from rowcast.operators.metrics import (
    confusion_counts,
    ranking_quality,
    regression_metrics,
)
from rowcast.operators.reshape import union_all
from rowcast.session import cached, run_concurrently

# Log-odds at which a probability is 0 or 1 to double precision.
ONE_CLASS_LOG_ODDS = 40.0

# Maximum concurrent fits. More fits use the idle time between iterations, but each caches its own
# scaled copy of the data.
PARALLEL_FITS = 4
# MLlib's limit for solving least squares in one pass.
MAX_NORMAL_TERMS = 4096

_CONVERGENCE_PARAMS = {"maxIter": 500, "tol": 1e-10}
# A fit is unique if synthetic weights, each about one standard deviation in size, are recovered
# within this tolerance.
_WEIGHT_RECOVERY_TOLERANCE = 1e-3


def one_class_intercept(n_rows: float, n_positives: float) -> float | None:
    """Return the fallback logistic intercept for single-class data, or None for empty data."""
    if not n_rows:
        return None
    return ONE_CLASS_LOG_ODDS if n_positives else -ONE_CLASS_LOG_ODDS


class _WeightedExamples(NamedTuple):
    """Distinct rows as a ``table`` with ``label``, ``features`` and their count, ``_n``.

    MLlib treats weights as reliability weights rather than frequencies, so it divides sums of
    squares by ``freedom`` instead of roughly ``n_rows``. Penalties must be rescaled to compensate.
    """

    table: DataFrame
    n_rows: int
    label_sum: float
    freedom: float

    def stretch(self, divisor: int) -> float:
        """Return the ratio of MLlib's standard deviations to those computed with ``divisor``."""
        return math.sqrt(divisor / self.freedom) if self.freedom > 0 else 1.0


class _WideTrainer:
    def __init__(self, df: DataFrame, features: Features):
        self._rows, self._features = df, features

    def row_counts(self) -> dict[Hashable, int]:
        return dict(self._rows.groupBy("part").count().collect())

    def design(self, parts: Parts) -> Design:
        codebook = Codebook.learn(self._rows_of(parts), self._features.categorical)
        return Design(self._features, codebook.categories())

    def _rows_of(self, parts: Parts) -> DataFrame:
        return self._rows.filter(F.col("part").isin(*parts))

    @contextmanager
    def _examples(self, design: Design, parts: Parts) -> Iterator[_WeightedExamples]:
        """Yield cached, weighted examples whose feature vectors follow the design's term order."""
        codebook = Codebook.of(self._rows.sparkSession, design.categories)
        categorical = self._features.categorical
        ordered_features = Features(self._features.numeric + categorical, categorical)
        distinct_df = (
            self._rows_of(parts)
            .groupBy("label", *map(quoted, ordered_features.columns))
            .agg(F.count("*").alias("_n"))
        )
        vectors_df = assemble_feature_vectors(
            codebook.encode(distinct_df), ordered_features, codebook.sizes
        )
        input_cols = map(quoted, ordered_features.columns)
        with cached(
            vectors_df.selectExpr("label", "features", "double(_n) AS _n", *input_cols)
        ) as df:
            totals_df = df.selectExpr(
                "bigint(coalesce(sum(_n), 0))",
                "sum(_n * label)",
                "sum(_n) - sum(_n * _n) / sum(_n)",
            )
            yield _WeightedExamples(df, *totals_df.first())

    def _fit_all(
        self, fit: Callable[[Penalty], FittedModel], penalties: Sequence[Penalty]
    ) -> list[FittedModel]:
        tasks = [partial(fit, penalty) for penalty in penalties]
        return run_concurrently(self._rows.sparkSession, tasks, at_most=PARALLEL_FITS)

    def _scored(
        self, models: Sequence[FittedModel], parts: Parts, output_col: str
    ) -> DataFrame:
        """Return one scored row per input row and model, using each model's index as its name."""
        spark = self._rows.sparkSession
        terms = union_all(
            model.term_table(spark, str(index)) for index, model in enumerate(models)
        )
        return LinearModels(terms).score(self._rows_of(parts), output_col)


class WideLinearTrainer(_WideTrainer):
    def fit(
        self,
        design: Design,
        parts: Parts,
        penalties: Sequence[Penalty],
        near: FittedModel | None = None,
    ) -> list[FittedModel]:
        with self._examples(design, parts) as examples:
            if not examples.n_rows:
                return [
                    FittedModel.constant(design, penalty, None) for penalty in penalties
                ]
            std_ratio = examples.stretch(examples.n_rows)
            vectors = (array_to_vector(F.array("label")), F.col("features"))
            std_df = examples.table.select(
                *(Summarizer.std(v, F.col("_n")) for v in vectors)
            )
            (label_std,), feature_stds = (
                std.toArray() / std_ratio for std in std_df.first()
            )
            # Only the iterative solver standardises with the inflated standard deviations.
            solver = "normal" if len(design.terms) <= MAX_NORMAL_TERMS else "l-bfgs"
            correction = 1.0 if solver == "normal" else std_ratio
            all_have_l2 = all(penalty.strengths()[1] for penalty in penalties)
            full_rank = all_have_l2 or _has_full_rank(
                examples.table, design, feature_stds, solver
            )

            def fit(penalty: Penalty) -> FittedModel:
                l1, l2 = penalty.strengths()
                estimator = LinearRegression(
                    solver=solver, **_mllib_params(l1 / correction, l2 / correction)
                )
                model = estimator.fit(examples.table)
                weights = model.coefficients.toArray()
                objective = model.summary.meanSquaredError / 2
                objective += penalty.cost(weights * feature_stds, label_std or 1.0)
                is_unique = full_rank or l2 > 0
                return FittedModel(
                    design, penalty, model.intercept, weights, objective, is_unique
                )

            return self._fit_all(fit, penalties)

    def evaluate(
        self, models: Sequence[FittedModel], parts: Parts
    ) -> list[RegressionScores]:
        metrics_df = regression_metrics(
            self._scored(models, parts, "prediction"), ["model_name"]
        )
        scores = [RegressionScores(self._rows_of(parts).count())] * len(models)
        for row in metrics_df.collect():
            scores[int(row.model_name)] = RegressionScores(row.n_rows, row.mse, row.r2)
        return scores


class WideLogisticTrainer(_WideTrainer):
    def fit(
        self,
        design: Design,
        parts: Parts,
        penalties: Sequence[Penalty],
        near: FittedModel | None = None,
    ) -> list[FittedModel]:
        with self._examples(design, parts) as examples:
            n_rows = examples.n_rows
            n_positives = examples.label_sum or 0
            if n_positives in (0, n_rows):
                intercept = one_class_intercept(n_rows, n_positives)
                return [
                    FittedModel.constant(design, penalty, intercept)
                    for penalty in penalties
                ]
            std_ratio = examples.stretch(n_rows - 1)

            def fit(penalty: Penalty) -> FittedModel:
                l1, l2 = penalty.strengths()
                estimator = LogisticRegression(
                    **_mllib_params(l1 / std_ratio, l2 / std_ratio**2)
                )
                model = estimator.fit(examples.table)
                weights = model.coefficients.toArray()
                history = model.summary.objectiveHistory
                return FittedModel(
                    design, penalty, model.intercept, weights, history[-1]
                )

            return self._fit_all(fit, penalties)

    def evaluate(self, models: Sequence[FittedModel], parts: Parts) -> list[Confusion]:
        scored_df = self._scored(models, parts, "score").withColumn(
            "prediction", binarize("score", 0)
        )
        counts = np.zeros((len(models), 2, 2), dtype=int)
        for row in confusion_counts(scored_df, ["model_name"]).collect():
            counts[int(row.model_name), int(row.label), row.prediction] = row.n_rows
        return [Confusion(*matrix.ravel().tolist()) for matrix in counts]

    def areas_under_curve(
        self, models: Sequence[FittedModel], parts: Parts
    ) -> list[float | None]:
        metrics_df = ranking_quality(
            self._scored(models, parts, "score"), ["model_name"]
        )
        auc_by_model = dict(metrics_df.select("model_name", "auc").collect())
        return [auc_by_model.get(str(index)) for index in range(len(models))]


def _has_full_rank(
    df: DataFrame, design: Design, feature_stds: np.ndarray, solver: str
) -> bool:
    """Return True if no term is constant or a linear combination of the others.

    MLlib does not report rank, so this fits synthetic labels generated from random weights. The fit
    recovers those weights only if the solution is unique.
    """
    if not feature_stds.all():
        return False
    true_weights = (
        np.random.default_rng(0).standard_normal(len(feature_stds)) / feature_stds
    )
    labelled_df = FittedModel(design, Penalty(), 0.0, true_weights, None).score(
        df, "_planted"
    )
    strict_params = _mllib_params(0.0, 0.0) | {"maxIter": 2000, "tol": 1e-15}
    model = LinearRegression(solver=solver, labelCol="_planted", **strict_params).fit(
        labelled_df
    )
    return bool(
        np.linalg.norm((model.coefficients.toArray() - true_weights) * feature_stds)
        < _WEIGHT_RECOVERY_TOLERANCE
    )


def _mllib_params(l1: float, l2: float) -> dict[str, float | str]:
    l1_ratio = l1 / (l1 + l2) if l1 else 0.0
    return {
        "regParam": l1 + l2,
        "elasticNetParam": l1_ratio,
        "weightCol": "_n",
        **_CONVERGENCE_PARAMS,
    }
