"""Brute-force reference models that use in-memory tables and dense one-hot matrices."""

import hashlib
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from tests.compare import sql_to_pandas

GYM_NUMBERS = ["age", "height", "weight"]
GYM_CATEGORIES = ["gender"]
HOUSE_NUMERIC_FEATURES = (
    "bedrooms bathrooms sqft_living sqft_above_percentage floors waterfront".split()
)
HOUSE_CATEGORICAL_FEATURES = ["condition_rating", "grade", "zipcode"]
VIEW_NUMERIC_FEATURES = ["first_sub", "age", "all_time_views", "last_month_views"]
VIEW_CATEGORICAL_FEATURES = [
    "payment_method_type",
    "country",
    "rebill_period_in_months",
]
TRIAL_NUMERIC_FEATURES = ["rebill_period", "chapter_access_count", "seconds_watched"]


def complete(df: pd.DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    return df[np.isfinite(df[list(columns)].astype(float)).all(axis=1)].reset_index(
        drop=True
    )


def read_gym_rows(data_dir: str) -> pd.DataFrame:
    df = sql_to_pandas(data_dir, "SELECT *, no_of_reps AS label FROM gym_competitors")
    return complete(df, ["label", *GYM_NUMBERS])


def read_all_house_rows(data_dir: str) -> pd.DataFrame:
    string_casts = ", ".join(
        f"{column}::VARCHAR AS {column}" for column in HOUSE_CATEGORICAL_FEATURES
    )
    derived_cols = "price AS label, sqft_above / sqft_living AS sqft_above_percentage"
    return sql_to_pandas(
        data_dir, f"SELECT * REPLACE ({string_casts}), {derived_cols} FROM house_sales"
    )


def read_house_rows(data_dir: str) -> pd.DataFrame:
    return complete(read_all_house_rows(data_dir), ["label", *HOUSE_NUMERIC_FEATURES])


def read_view_rows(data_dir: str) -> pd.DataFrame:
    period_cast = "rebill_period_in_months::VARCHAR AS rebill_period_in_months"
    df = sql_to_pandas(
        data_dir,
        f"SELECT * REPLACE ({period_cast}) FROM chapter_views WHERE NOT is_cancelled AND age NOT NULL",
    )
    df = df.fillna(dict.fromkeys([*VIEW_NUMERIC_FEATURES, "next_month_views"], 0))
    return df.assign(
        label=df.next_month_views, idle=(df.next_month_views <= 0).astype(int)
    )


def read_trial_rows(data_dir: str) -> pd.DataFrame:
    df = sql_to_pandas(
        data_dir,
        """SELECT t.*, coalesce(country_group, 'OTHER') AS country_group,
            if(payments_made >= 1, 1, 0) AS label
        FROM free_trials t LEFT JOIN country_groups USING (country)""",
    )
    return complete(df, TRIAL_NUMERIC_FEATURES)


def hash_buckets(keys: pd.Series, seed: int) -> np.ndarray:
    digests = (hashlib.md5(f"{seed}:{key}".encode()).hexdigest() for key in keys)
    return np.array([int(digest[:8], 16) % 10_000 for digest in digests])


def one_hot(
    df: pd.DataFrame,
    train_df: pd.DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols=(),
) -> pd.DataFrame:
    """Build a dense design matrix with a leading intercept and columns named after model terms."""
    columns = {
        "intercept": np.ones(len(df)),
        **{name: df[name] for name in numeric_cols},
    }
    for name in categorical_cols:
        counts = Counter(train_df[name].dropna())
        for value in sorted(sorted(counts), key=counts.get, reverse=True)[:-1]:
            columns[f"{name}={value}"] = df[name] == value
    return pd.DataFrame(columns, index=df.index).astype(float)


def least_squares(x, y) -> np.ndarray | None:
    """Return the least-squares weights, or None if the solution is not unique."""
    weights, _, rank, _ = np.linalg.lstsq(
        np.asarray(x), np.asarray(y, dtype=float), rcond=1e-12
    )
    return weights if rank == x.shape[1] else None


def ridge(x, y, reg_param: float) -> np.ndarray:
    x, y = np.asarray(x), np.asarray(y, dtype=float)
    penalty_matrix = np.diag(x.std(axis=0) * np.sqrt(len(y) * reg_param / y.std()))
    return np.linalg.lstsq(
        np.vstack([x, penalty_matrix]), np.r_[y, np.zeros(x.shape[1])]
    )[0]


def objective(
    x, y, weights, reg_param: float, l1_ratio: float, logistic: bool = False
) -> float:
    x, y = np.asarray(x), np.asarray(y, dtype=float)
    z = x @ weights
    beta = weights * x.std(axis=0, ddof=int(logistic))
    if logistic:
        loss = np.mean(np.logaddexp(0, z) - y * z)
        label_scale = 1.0
    else:
        loss = np.mean((z - y) ** 2) / 2
        label_scale = y.std()
    return loss + reg_param * (
        l1_ratio * np.abs(beta).sum()
        + (1 - l1_ratio) * (beta @ beta) / (2 * label_scale)
    )


def elastic_net(
    x, y, reg_param: float, l1_ratio: float, logistic: bool = False
) -> np.ndarray:
    """Minimise ``objective`` by accelerated proximal gradient descent."""
    x, y = np.asarray(x), np.asarray(y, dtype=float)
    std = x.std(axis=0, ddof=int(logistic))
    has_variance = std > 0
    z = np.c_[
        np.ones(len(y)), (x - x.mean(axis=0))[:, has_variance] / std[has_variance]
    ]
    gram, moment = z.T @ z / len(y), z.T @ y / len(y)
    l1 = reg_param * l1_ratio
    l2 = reg_param * (1 - l1_ratio) / (1.0 if logistic else y.std())
    step_size = (4 if logistic else 1) / np.linalg.eigvalsh(gram)[-1]

    beta = lookahead = np.zeros(len(gram))
    momentum_steps = 0
    for _ in range(100_000):
        fitted_moment = (
            z.T @ (1 + np.tanh(z @ lookahead / 2)) / (2 * len(y))
            if logistic
            else gram @ lookahead
        )
        new_beta = lookahead - step_size * (fitted_moment - moment)
        new_beta[1:] = (
            new_beta[1:] - new_beta[1:].clip(-step_size * l1, step_size * l1)
        ) / (1 + step_size * l2)
        if np.abs(new_beta - lookahead).max() < 1e-10 * y.std():
            break
        momentum_steps = (
            0 if (lookahead - new_beta) @ (new_beta - beta) > 0 else momentum_steps + 1
        )
        beta, lookahead = new_beta, new_beta + momentum_steps / (momentum_steps + 3) * (
            new_beta - beta
        )
    weights = np.zeros(x.shape[1])
    weights[has_variance] = new_beta[1:] / std[has_variance]
    weights[0] = new_beta[0] - weights @ x.mean(axis=0)
    return weights


def rmse_and_r2(y, prediction) -> tuple[float, float | None]:
    y = np.asarray(y, dtype=float)
    mse = float(np.mean((y - np.asarray(prediction)) ** 2))
    return mse**0.5, (1 - mse / float(y.var()) if y.min() < y.max() else None)


def exhaustive_tree(df: pd.DataFrame, depth: int) -> pd.Series:
    """Return each trial's leaf mean from a greedy Gini tree that evaluates every possible split."""
    y = df.label.to_numpy()
    groups = sorted(set(df.country_group))
    subsets = (
        subset for k in range(1, len(groups)) for subset in combinations(groups, k)
    )
    splits = [df.country_group.isin(subset).to_numpy() for subset in subsets if depth]
    for values in (df[name].to_numpy() for name in TRIAL_NUMERIC_FEATURES if depth):
        splits += [values <= threshold for threshold in np.unique(values)[:-1]]
    if not splits:
        return pd.Series(y.mean(), df.index)
    left_mask = min(
        splits,
        key=lambda mask: y[mask].var() * mask.sum() + y[~mask].var() * (~mask).sum(),
    )
    child_predictions = [
        exhaustive_tree(df[mask], depth - 1) for mask in (left_mask, ~left_mask)
    ]
    return pd.concat(child_predictions).loc[df.index]
