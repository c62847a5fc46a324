"""Feature selection. Both methods evaluate all candidates from the correlation matrix alone."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from rowcast.functions.sqltext import all_finite
from rowcast.operators.correlation import correlation_array
from rowcast.reports import create_local_df

# Correlations that agree to this many decimals differ only by floating-point error.
CORRELATION_DECIMALS = 12
R2_TIE_TOLERANCE = 1e-9
# Below this fraction of residual variance, a candidate is collinear with the selected features.
MIN_RESIDUAL_VARIANCE = 1e-11


def screen_features(
    df: DataFrame,
    target: str,
    candidates: Sequence[str],
    min_target_corr: float = 0.1,
    max_feature_corr: float = 0.8,
) -> DataFrame:
    """Select features greedily, in descending order of absolute correlation with the target.

    A candidate is ``weak`` if that correlation is below ``min_target_corr``, ``redundant`` if its
    absolute correlation with a selected feature is at least ``max_feature_corr``, and ``kept``
    otherwise. Missing values are treated as 0.
    """
    corr_matrix = correlation_array(df, [*candidates, target])
    abs_corr = np.nan_to_num(np.abs(corr_matrix), nan=-1.0).round(CORRELATION_DECIMALS)
    order = sorted(
        range(len(candidates)), key=lambda i: (-abs_corr[i, -1], candidates[i])
    )
    selected, rows = [], []
    for rank, i in enumerate(order, start=1):
        redundant_with = next(
            (candidates[j] for j in selected if abs_corr[i, j] >= max_feature_corr),
            None,
        )
        if abs_corr[i, -1] < min_target_corr:
            decision, redundant_with = "weak", None
        elif redundant_with is not None:
            decision = "redundant"
        else:
            decision = "kept"
            selected.append(i)
        r = None if np.isnan(corr_matrix[i, -1]) else corr_matrix[i, -1]
        rows.append((candidates[i], r, rank, decision, redundant_with))
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, r double, strength_rank int, decision string, repeats_column string",
    )


def forward_selection(
    df: DataFrame, target: str, candidates: Sequence[str], min_gain: float = 0.001
) -> DataFrame:
    """Repeatedly add the candidate with the largest least-squares R2 gain, down to ``min_gain``.

    Uses only rows where the target and all candidates are finite. Ties are broken by column name.
    """
    names = sorted(candidates)
    complete_df = df.filter(all_finite(*names, target))
    # Residual covariance after regressing out the selected features; the target comes last.
    residual_cov = np.nan_to_num(correlation_array(complete_df, [*names, target]))
    steps, r2 = [], 0.0
    while (
        eligible := np.flatnonzero(np.diag(residual_cov)[:-1] > MIN_RESIDUAL_VARIANCE)
    ).size:
        gains = residual_cov[eligible, -1] ** 2 / residual_cov[eligible, eligible]
        best_index = np.argmax(gains >= gains.max() - R2_TIE_TOLERANCE)
        if gains[best_index] < min_gain:
            break
        selected = eligible[best_index]
        r2 = min(r2 + gains[best_index], 1.0)
        steps.append((len(steps) + 1, names[selected], r2))
        residual_cov = (
            residual_cov
            - np.outer(residual_cov[selected], residual_cov[selected])
            / residual_cov[selected, selected]
        )
    return create_local_df(
        df.sparkSession, steps, "step_no int, column_name string, r2 double"
    )
