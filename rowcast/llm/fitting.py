"""Shared text classifier utilities: sparse matrices, an L-BFGS optimiser and model persistence."""

import io
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from rowcast.operators.bounded import collect_bounded
from rowcast.reports import create_local_df

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 40


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate format: the row, column and value of each non-zero entry."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float = 1.0

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, n_columns
        )


class SavedArrays:
    """Add ``save`` and ``load`` to a dataclass whose fields are all NumPy arrays."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet folder, with one row per array in ``.npy`` format."""
        rows = []
        for field in fields(self):
            buffer = io.BytesIO()
            np.save(buffer, getattr(self, field.name), allow_pickle=False)
            rows.append((field.name, buffer.getvalue()))
        create_local_df(spark, rows, "name string, content binary").coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        rows = collect_bounded(
            spark.read.parquet(path), len(fields(cls)), f"arrays for a {cls.__name__}"
        )
        return cls(**{row.name: np.load(io.BytesIO(row.content)) for row in rows})


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimise(objective: Objective, x0: np.ndarray, max_steps: int = 200) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` returns the loss and its gradient."""
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _lbfgs_direction(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-7 * max(abs(loss), 1):
            break
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
