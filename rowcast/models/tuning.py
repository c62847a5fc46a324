"""Model selection and out-of-sample error estimation for any ``Trainer``."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowcast.models.fitted import FittedModel, Parts, Penalty, RegressionScores, Trainer
from rowcast.operators.split import FIT, HOLDOUT, TRAIN, TRAINING_PARTS, VALIDATION
from rowcast.reports import JobResult, Report

EVALUATION_SPLITS = {TRAIN: TRAINING_PARTS, HOLDOUT: (HOLDOUT,)}


def penalty_grid(
    reg_params: Sequence[float], elastic_net_params: Sequence[float] = (0.0, 0.5, 1.0)
) -> list[Penalty]:
    return [Penalty(*params) for params in product(reg_params, elastic_net_params)]


def index_of_best(scores: Sequence[float | None]) -> int:
    """Return the index of the highest score. Ties go to the first, and None ranks last."""
    return max(
        range(len(scores)), key=lambda i: (scores[i] is not None, scores[i] or 0.0)
    )


def fit_single_model(
    trainer: Trainer, parts: Parts, penalty: Penalty = Penalty()
) -> FittedModel:
    """Learn the categories and fit one model, both on ``parts``."""
    (model,) = trainer.fit(trainer.design(parts), parts, [penalty])
    return model


@dataclass(frozen=True)
class GridSearchResult:
    """Validation scores for all candidates, and the best model refitted on all training rows."""

    grid: Sequence[Penalty]
    metric: str
    scores: Sequence[float | None]
    model: FittedModel

    def settings(self) -> list[Column]:
        """Return the best model's penalty parameters as literal columns."""
        return [
            F.lit(value).alias(name)
            for name, value in self.model.penalty._asdict().items()
        ]

    def result(self, spark: SparkSession) -> JobResult:
        """Return a ``JobResult`` with the candidates as its main table."""
        reports = self.reports()
        return JobResult(reports.pop("candidates").to_frame(spark), reports, self.model)

    def reports(self) -> dict[str, Report]:
        best_index = index_of_best(self.scores)
        schema = f"reg_param double, elastic_net_param double, validation_{self.metric} double"
        rows = [
            (*penalty, score)
            for penalty, score in zip(self.grid, self.scores, strict=True)
        ]
        flagged_rows = [(*row, index == best_index) for index, row in enumerate(rows)]
        return {
            "candidates": Report(f"{schema}, is_best boolean", flagged_rows),
            "best_settings": Report(schema, [rows[best_index]]),
            "coefficients": self.model.coefficients(),
        }


def grid_search(
    trainer: Trainer, grid: Sequence[Penalty], metric: str
) -> GridSearchResult:
    """Fit each penalty on the ``fit`` rows, score it on ``validation``, and refit the best on both.

    ``metric`` names a score where higher is better: ``r2``, or for a classifier also ``accuracy``
    or ``auc``. Categories are learned once, on both parts.
    """
    (result,) = grid_search_per_metric(trainer, grid, [metric])
    return result


def grid_search_per_metric(
    trainer: Trainer, grid: Sequence[Penalty], metrics: Sequence[str]
) -> list[GridSearchResult]:
    """Run a ``grid_search`` per metric, reusing candidate fits and refits across metrics."""
    design = trainer.design(TRAINING_PARTS)
    candidates = trainer.fit(design, [FIT], grid)

    @cache
    def evaluate_candidates() -> list:
        return trainer.evaluate(candidates, [VALIDATION])

    @cache
    def refit(model: FittedModel) -> FittedModel:
        return trainer.fit(design, TRAINING_PARTS, [model.penalty], near=model)[0]

    search_results = []
    for metric in metrics:
        if metric == "auc":
            scores = trainer.areas_under_curve(candidates, [VALIDATION])
        else:
            scores = [getattr(result, metric) for result in evaluate_candidates()]
        best_model = candidates[index_of_best(scores)]
        search_results.append(GridSearchResult(grid, metric, scores, refit(best_model)))
    return search_results


def regression_report(
    trainer: Trainer,
    model: FittedModel,
    splits: Mapping[str, Parts] = EVALUATION_SPLITS,
) -> Report:
    """Report a least-squares model's error metrics for each non-empty split."""
    rows = []
    for split, parts in splits.items():
        (scores,) = trainer.evaluate([model], parts)
        if scores.n_rows:
            rows.append((split, scores.n_rows, scores.mse, scores.rmse, scores.r2))
    return Report(
        "split_name string, n_rows bigint, mse double, rmse double, r2 double", rows
    )


def classification_reports(trainer: Trainer, model: FittedModel) -> dict[str, Report]:
    """Report a logistic model's metrics per non-empty split, and per label on the holdout set."""
    results = {
        split: trainer.evaluate([model], parts)[0]
        for split, parts in EVALUATION_SPLITS.items()
    }
    metric_rows = [
        (
            split,
            confusion.n_rows,
            confusion.accuracy,
            confusion.recall,
            confusion.precision,
        )
        for split, confusion in results.items()
        if confusion.n_rows
    ]
    metric_schema = "accuracy double, recall_rate double, precision_rate double"
    return {
        "metrics": Report(
            f"split_name string, n_rows bigint, {metric_schema}", metric_rows
        ),
        "holdout_counts": results[HOLDOUT].counts(),
        "holdout_rates": results[HOLDOUT].rates(),
    }


def cross_validate(trainer: Trainer) -> dict[Hashable, RegressionScores]:
    """Score each fold using categories and a least-squares model learned on the other folds."""
    folds = sorted(trainer.row_counts())
    return {
        fold: _score_out_of_sample(
            trainer, [other for other in folds if other != fold], fold
        )
        for fold in folds
    }


def backtest(trainer: Trainer) -> dict[Hashable, RegressionScores]:
    """Score each period, in sort order, with a least-squares model fitted on all earlier ones."""
    periods = sorted(trainer.row_counts())
    return {
        period: _score_out_of_sample(trainer, periods[:index], period)
        for index, period in enumerate(periods)
    }


def _score_out_of_sample(
    trainer: Trainer, train_parts: Parts, test_part: Hashable
) -> RegressionScores:
    """Fit a model on ``train_parts`` and evaluate it on ``test_part``.

    Returns only the row count if the solution is not unique, because equally good fits can give
    different predictions on unseen rows.
    """
    model = fit_single_model(trainer, train_parts)
    (scores,) = trainer.evaluate([model], [test_part])
    return scores if model.is_unique else RegressionScores(scores.n_rows)
