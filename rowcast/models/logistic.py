"""Penalised logistic regression using a small number of Spark aggregations.

Each aggregation computes one Newton step (a weighted least-squares fit) for all candidate models.
A grid of any size therefore takes about seven passes over a compact copy of the data, whereas a
gradient method takes dozens of passes per candidate.
"""

import math
from collections.abc import Hashable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import (
    all_finite,
    array_of,
    constant_array,
    literal,
    quoted,
)
from rowcast.models.fitted import (
    ClassifierTrainer,
    Confusion,
    Design,
    FittedModel,
    Parts,
    Penalty,
)
from rowcast.models.solver import newton_step
from rowcast.models.summary import (
    CONSTANT,
    FIRST_TERM,
    LABEL,
    MAX_SUMS,
    Moments,
    Summary,
    summarise,
    unpack_symmetric_blocks,
    sum_blocks_with_indicators,
)
from rowcast.models.wide import WideLogisticTrainer, one_class_intercept
from rowcast.operators.encoding import Features
from rowcast.operators.lookup import translate_with_entries
from rowcast.operators.metrics import ranking_quality
from rowcast.session import scratch_table

MAX_PASSES = 100
# Newton's method converges quadratically, so stop after a step that improves by less than this.
CONVERGENCE_TOLERANCE = 1e-8

# The scratch table is split into one file per core, with this floor on the target rows per file.
_MIN_ROWS_PER_FILE = 20_000


@contextmanager
def logistic_trainer(
    rows: DataFrame, features: Features, rejected: Parts = ()
) -> Iterator[ClassifierTrainer]:
    """Yield a logistic trainer for ``rows`` with 0/1 labels, valid until the context exits.

    Rows in ``rejected`` parts are only counted. Falls back to MLlib if the design is too wide to
    summarise.
    """
    summary = summarise(rows, features, rejected)
    if summary is None:
        yield WideLogisticTrainer(rows, features)
        return
    max_part_rows = max(summary.row_counts().values(), default=0)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(math.ceil(max_part_rows / n_cores), _MIN_ROWS_PER_FILE)
    encoded_df = _encode_examples(rows.filter(~F.col("part").isin(*rejected)), summary)
    with scratch_table(
        encoded_df, "examples", ["part"], maxRecordsPerFile=rows_per_file
    ) as examples:
        yield LogisticTrainer(summary, examples)


def _encode_examples(rows: DataFrame, summary: Summary) -> DataFrame:
    """Filter to complete rows and encode categories as integer indices, without a shuffle."""
    features = summary.features
    rows = rows.filter(all_finite("label", *features.numeric))
    columns = ["part", "int(label = 1) AS label"]
    for index, (column, levels) in enumerate(
        zip(features.categorical, summary.categories)
    ):
        level_by_value = {value: level for level, value in enumerate(levels.values)}
        value_counts = levels.totals(
            summary.products[:, CONSTANT, CONSTANT]
        ).most_common()
        entries = {
            value: level_by_value[value]
            for value, _ in value_counts
            if value is not None
        }
        rows = translate_with_entries(rows, column, entries, f"_level{index}", "int")
        columns.append(
            f"coalesce(_level{index}, {level_by_value.get(None, 0)}) AS level{index}"
        )
    numeric_exprs = (
        f"double({quoted(name)}) AS x{index}"
        for index, name in enumerate(features.numeric)
    )
    return rows.selectExpr(*columns, *numeric_exprs)


@dataclass
class _OptimiserState:
    """Newton iteration state for one model. Iterates are (intercept at the origins, weights...)."""

    penalty: Penalty
    scale: np.ndarray
    trial: np.ndarray
    best: np.ndarray | None = None
    objective: float = math.inf
    done: bool = False

    def advance(self, means: np.ndarray) -> None:
        """Take a Newton step or backtrack, given the weighted cross products at the trial point."""
        trial_objective = means[LABEL, LABEL] + self._cost(self.trial)
        if trial_objective > self.objective:
            self.trial = (self.trial + self.best) / 2
            return
        self.best, self.objective = self.trial, trial_objective
        intercept_delta, weights = newton_step(
            means, self.best[1:], self.scale, *self.penalty.strengths()
        )
        self.trial = np.array([self.best[0] + intercept_delta, *weights])

        step = np.insert(self.trial - self.best, LABEL, 0.0)
        improvement = means[LABEL] @ step - step @ means @ step / 2
        improvement += self._cost(self.best) - self._cost(self.trial)
        if improvement < CONVERGENCE_TOLERANCE:
            self.best, self.objective, self.done = (
                self.trial,
                trial_objective - improvement,
                True,
            )

    def _cost(self, coefs: np.ndarray) -> float:
        return self.penalty.cost(coefs[1:] * self.scale)


class LogisticTrainer:
    """Minimises the mean log loss plus the penalty, matching ``LogisticRegression``."""

    def __init__(self, summary: Summary, examples: DataFrame):
        self._summary, self._examples = summary, examples
        self._numbers = [f"x{index}" for index in range(len(summary.features.numeric))]
        self._levels = [f"level{index}" for index in range(len(summary.categories))]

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
        if moments is None or not moments.deviations[0]:
            intercept = moments and one_class_intercept(
                moments.n_rows, moments.origins[0]
            )
            return [
                FittedModel.constant(design, penalty, intercept)
                for penalty in penalties
            ]
        n_rows = moments.n_rows
        scale = moments.deviations[1:] * math.sqrt(n_rows / (n_rows - 1))

        if near is not None and near.is_unique:
            initial_coefs = np.array(
                [near.intercept + moments.origin_effect(near.weights), *near.weights]
            )
            states = [
                _OptimiserState(penalty, scale, initial_coefs) for penalty in penalties
            ]
        else:
            initial_coefs, means = _base_rate_model(
                moments.means, float(moments.origins[0])
            )
            states = [
                _OptimiserState(penalty, scale, initial_coefs) for penalty in penalties
            ]
            for state in states:
                state.advance(means)

        # Each pass collects sums per candidate and cell, so a large grid may need to be batched.
        sums_per_model = self._summary.n_cells(parts) * math.comb(
            len(self._numbers) + 3, 2
        )
        batch_size = max(MAX_SUMS // sums_per_model, 1)
        for _ in range(MAX_PASSES * math.ceil(len(states) / batch_size) + 1):
            batch = [state for state in states if not state.done][:batch_size]
            if not batch:
                return [_build_fitted_model(design, state, moments) for state in states]
            coef_vectors = [state.trial for state in batch]
            sums = self._weighted_products(
                design, coef_vectors, moments.origins[1:], parts
            )
            for state, products in zip(batch, sums, strict=True):
                state.advance(products / n_rows)
        raise ArithmeticError(
            f"Logistic regression did not converge in {MAX_PASSES} passes."
        )

    def evaluate(self, models: Sequence[FittedModel], parts: Parts) -> list[Confusion]:
        """Compute confusion matrices in a single pass. All models must share the same design."""
        if any(model.intercept is None for model in models):
            return [Confusion() for _ in models]
        counts_expr = array_of(
            f"count_if(2 * label + int(z > 0) = {cell})" for cell in range(4)
        )
        counts = dict(
            self._applied(models, parts)
            .groupBy("model")
            .agg(F.expr(counts_expr))
            .collect()
        )
        return [Confusion(*counts.get(index, ())) for index in range(len(models))]

    def areas_under_curve(
        self, models: Sequence[FittedModel], parts: Parts
    ) -> list[float | None]:
        if any(model.intercept is None for model in models):
            return [None for _ in models]
        scored_df = self._applied(models, parts).withColumnRenamed("z", "score")
        auc_by_model = dict(
            ranking_quality(scored_df, ["model"]).select("model", "auc").collect()
        )
        return [auc_by_model.get(index) for index in range(len(models))]

    def _applied(self, models: Sequence[FittedModel], parts: Parts) -> DataFrame:
        coef_vectors = [np.array([model.intercept, *model.weights]) for model in models]
        return self._scored(
            models[0].design, coef_vectors, np.zeros(len(self._numbers)), parts
        )

    def _scored(
        self,
        design: Design,
        coef_vectors: Sequence[np.ndarray],
        origins: np.ndarray,
        parts: Parts,
    ) -> DataFrame:
        """Return a row per example and ``model``, with centred numeric features and log-odds ``z``.

        Weights are passed as constant arrays and parts are selected by partition pruning, so every
        pass of a fit reuses the same generated code.
        """
        # One row per model, indexed like a cross-product matrix and zero-padded for slot -1.
        weights = np.pad(
            np.insert(np.array(coef_vectors), LABEL, 0.0, axis=1), [(0, 0), (0, 1)]
        )
        term_exprs = [f"{constant_array(weights[:, CONSTANT])}[model]"]
        for slot, x in enumerate(self._numbers, start=FIRST_TERM):
            term_exprs.append(f"{constant_array(weights[:, slot])}[model] * {x}")
        for level, slots in zip(self._levels, self._summary.slots(design), strict=True):
            level_weights = constant_array(weights[:, slots].ravel())
            term_exprs.append(f"{level_weights}[model * {len(slots)} + {level}]")
        centred_exprs = (
            f"coalesce({x} - {literal(origin)}, 0D) AS {x}"
            for x, origin in zip(self._numbers, origins, strict=True)
        )
        return (
            self._examples.filter(F.col("part").isin(*parts))
            .selectExpr("coalesce(label, 0) AS label", *self._levels, *centred_exprs)
            .selectExpr("*", f"explode(sequence(0, {len(coef_vectors) - 1})) AS model")
            .selectExpr("*", f"coalesce({' + '.join(term_exprs)}, 0D) AS z")
        )

    def _weighted_products(
        self,
        design: Design,
        coef_vectors: Sequence[np.ndarray],
        origins: np.ndarray,
        parts: Parts,
    ) -> Iterator[np.ndarray]:
        """Yield each model's loss, negative gradient and Hessian as one cross-product matrix.

        Examples are weighted by ``p * (1 - p)``. The label row holds the products with the residual
        ``label - p``, and its diagonal entry is replaced by the log loss.
        """

        def product_expr(a: str, b: str) -> str:
            if a == b == "residual":
                return "log1p(odds) + if(z > 0, 1 - label, label) * abs(z)"
            return f"{a} * {b}" if "residual" in (a, b) else f"weight * {a} * {b}"

        factors = ["1D", "residual", *self._numbers]
        pairs = combinations_with_replacement(factors, 2)
        cells = (
            self._scored(design, coef_vectors, origins, parts)
            .selectExpr("*", "exp(-abs(z)) AS odds")
            .selectExpr("*", "coalesce(1 / (1 + odds), 0D) AS likely")
            .selectExpr(
                "*",
                "label - if(z > 0, likely, likely * odds) AS residual",
                "coalesce(likely * odds / (1 + odds), 0D) AS weight",
            )
            .groupBy("model", *self._levels)
            .agg(
                F.expr(
                    f"{array_of(f'sum({product_expr(a, b)})' for a, b in pairs)} AS products"
                )
            )
            .toArrow()
        )
        model_ids = cells["model"].to_numpy()
        slots = self._summary.slots(design)
        for index in range(len(coef_vectors)):
            model_cells = cells.filter(model_ids == index)
            yield sum_blocks_with_indicators(
                unpack_symmetric_blocks(model_cells["products"], len(factors)),
                [
                    level_slots[model_cells[level].to_numpy()]
                    for level, level_slots in zip(self._levels, slots)
                ],
                len(design.terms),
            )


def _build_fitted_model(
    design: Design, state: _OptimiserState, moments: Moments
) -> FittedModel:
    weights = state.best[1:]
    intercept = float(state.best[0]) - moments.origin_effect(weights)
    return FittedModel(
        design, state.penalty, intercept, weights, float(state.objective)
    )


def _base_rate_model(means: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Return intercept-only coefficients that predict ``rate``, and their weighted cross products.

    All rows have equal weight under this model, so the first Newton step needs no extra pass.
    """
    initial_coefs = np.zeros(len(means) - 1)
    initial_coefs[0] = math.log(rate / (1 - rate))
    products = means * rate * (1 - rate)
    products[LABEL] = products[:, LABEL] = (
        means[LABEL] - means[CONSTANT, LABEL] * means[CONSTANT]
    )
    products[LABEL, LABEL] = -rate * math.log(rate) - (1 - rate) * math.log1p(-rate)
    return initial_coefs, products
