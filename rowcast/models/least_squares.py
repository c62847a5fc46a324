"""Ordinary least squares, ridge, elastic-net and lasso regression from a single scan.

The scan collects sufficient statistics for fitting and evaluation, so an entire grid search,
cross-validation or backtest reads the data once rather than several times per model.
"""

from collections.abc import Hashable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from rowcast.models.fitted import (
    Design,
    FittedModel,
    Parts,
    Penalty,
    RegressionScores,
    Trainer,
)
from rowcast.models.solver import EXACT_FIT_TOLERANCE, has_full_rank, newton_step
from rowcast.models.summary import LABEL, Summary, summarise
from rowcast.models.wide import WideLinearTrainer
from rowcast.operators.encoding import Features


def linear_trainer(
    rows: DataFrame, features: Features, rejected: Parts = ()
) -> Trainer:
    """Create a least-squares trainer for ``rows``. Rows in ``rejected`` parts are only counted.

    Falls back to MLlib if the design is too wide to summarise.
    """
    summary = summarise(rows, features, rejected)
    return (
        WideLinearTrainer(rows, features)
        if summary is None
        else LeastSquaresTrainer(summary)
    )


class LeastSquaresTrainer:
    """Minimises half the mean squared error plus the penalty, matching ``LinearRegression``."""

    def __init__(self, summary: Summary):
        self._summary = summary

    def row_counts(self) -> dict[Hashable, int]:
        return self._summary.row_counts()

    def design(self, parts: Parts) -> Design:
        return self._summary.design(parts)

    def fit(
        self,
        design: Design,
        parts: Parts,
        penalties: Sequence[Penalty],
        near: FittedModel | None = None,
    ) -> list[FittedModel]:
        moments = self._summary.moments(design, parts)
        if moments is None:
            return [
                FittedModel.constant(design, penalty, None) for penalty in penalties
            ]
        means = moments.means
        label_std = float(moments.deviations[0])
        scale = moments.deviations[1:]
        is_full_rank = has_full_rank(means, scale)
        if not label_std:
            label_std, scale = 1.0, np.zeros_like(scale)

        models = []
        for penalty in penalties:
            l1, l2 = penalty.strengths(label_std)
            centred_bias, weights = newton_step(
                means, np.zeros_like(scale), scale, l1, l2
            )
            objective = _mean_squared_error(means, centred_bias, weights) / 2
            objective += penalty.cost(weights * scale, label_std)
            intercept = (
                centred_bias
                + float(moments.origins[0])
                - moments.origin_effect(weights)
            )
            is_unique = is_full_rank or l2 > 0
            models.append(
                FittedModel(design, penalty, intercept, weights, objective, is_unique)
            )
        return models

    def evaluate(
        self, models: Sequence[FittedModel], parts: Parts
    ) -> list[RegressionScores]:
        return [self._scores(model, parts) for model in models]

    def _scores(self, model: FittedModel, parts: Parts) -> RegressionScores:
        moments = self._summary.moments(model.design, parts)
        if moments is None or model.intercept is None:
            return RegressionScores(moments.n_rows if moments else 0)
        centred_bias = (
            model.intercept + moments.origin_effect(model.weights) - moments.origins[0]
        )
        mse = _mean_squared_error(moments.means, centred_bias, model.weights)
        variance = float(moments.deviations[0]) ** 2
        return RegressionScores(
            moments.n_rows, mse, 1 - mse / variance if variance else None
        )


def _mean_squared_error(
    means: np.ndarray, centred_bias: float, weights: np.ndarray
) -> float:
    residual_coefs = np.array([centred_bias, -1.0, *weights])
    mse = float(residual_coefs @ means @ residual_coefs)
    return mse if mse > EXACT_FIT_TOLERANCE * means[LABEL, LABEL] else 0.0
