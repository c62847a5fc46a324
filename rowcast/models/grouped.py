"""Fit a small least-squares model per group, for any number of groups, in batch or streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import all_finite, array_of, quoted
from rowcast.models.solver import COLLINEARITY_TOLERANCE, EXACT_FIT_TOLERANCE


def fit_per_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    min_rows: int = 1,
) -> DataFrame:
    """Regress ``label`` on numeric ``features`` and an intercept, using each group's complete rows.

    Returns ``by``, ``n_rows``, ``intercept``, ``weights`` (an array in feature order), ``rmse`` and
    ``r2``. Coefficients and metrics are null for groups with fewer than ``min_rows`` rows or no
    unique solution. Only per-group covariances are shuffled, so skewed keys add no extra cost.
    """
    values = [f"double({quoted(column)})" for column in [*features, label]]
    n_features = y = len(features)
    upper_triangle = [(i, j) for i in range(y + 1) for j in range(i, y + 1)]
    nonconstant_checks = [f"min({value}) < max({value})" for value in values]
    complete_df = df.filter(all_finite(*features, label))
    moments_df = complete_df.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            f"{' AND '.join([f'count(*) >= {min_rows}', *nonconstant_checks[:y]])} AS can_fit"
        ),
        F.expr(f"{nonconstant_checks[y]} AS label_varies"),
        F.expr(f"{array_of(f'avg({value})' for value in values)} AS means"),
        *(
            F.expr(
                f"covar_pop({values[i]}, {values[j]}) AS {_matrix_entry_column(i, j)}"
            )
            for i, j in upper_triangle
        ),
    )
    moments_df = moments_df.selectExpr(
        "*",
        f"{array_of(_matrix_entry_column(i, i) for i in range(y + 1))} AS variances",
    )

    # Solve the normal equations by Gauss-Jordan elimination, one projection per feature. The
    # weights end up in the label's matrix column and the MSE in its diagonal entry.
    passthrough_cols = [
        *map(quoted, by),
        "n_rows",
        "can_fit",
        "label_varies",
        "means",
        "variances",
    ]
    for p in range(n_features):
        is_valid_pivot = f"can_fit AND {_matrix_entry_column(p, p)} > {COLLINEARITY_TOLERANCE} * variances[{p}]"
        pivot = f"if({is_valid_pivot}, {_matrix_entry_column(p, p)}, NULL)"
        elimination_exprs = [
            (
                f"{_matrix_entry_column(p, j)} / {pivot} AS {_matrix_entry_column(i, j)}"
                if i == p
                else f"{_matrix_entry_column(i, j)} - {_matrix_entry_column(i, p)} * {_matrix_entry_column(p, j)} / {pivot} AS {_matrix_entry_column(i, j)}"
            )
            for i, j in upper_triangle
            if j > p
        ]
        moments_df = moments_df.selectExpr(*passthrough_cols, *elimination_exprs)

    weight_cols = [_matrix_entry_column(i, y) for i in range(n_features)]
    mean_effect = " + ".join(
        f"{weight} * means[{i}]" for i, weight in enumerate(weight_cols)
    )
    mse = f"if({_matrix_entry_column(y, y)} <= {EXACT_FIT_TOLERANCE} * variances[{y}], 0D, {_matrix_entry_column(y, y)})"
    return moments_df.selectExpr(
        *map(quoted, by),
        "n_rows",
        f"means[{y}] - ({mean_effect}) AS intercept",
        f"{array_of(weight_cols)} AS weights",
        f"sqrt({mse}) AS rmse",
        f"if(label_varies, 1 - try_divide({mse}, variances[{y}]), NULL) AS r2",
    )


def _matrix_entry_column(i: int, j: int) -> str:
    return f"c{min(i, j)}_{max(i, j)}"
