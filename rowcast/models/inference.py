"""Significance statistics for least-squares coefficients, reusing the fit's aggregates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import all_finite, quoted
from rowcast.models.least_squares import LeastSquaresTrainer
from rowcast.models.summary import CONSTANT, FIRST_TERM, MAX_NUMERIC_FEATURES, summarise
from rowcast.models.terms import INTERCEPT
from rowcast.models.tuning import fit_single_model
from rowcast.operators.encoding import Features
from rowcast.operators.split import TRAIN
from rowcast.reports import Report

_SCHEMA = "term string, n_rows bigint, coefficient double, std_error double, t_value double, vif double"


def significance_report(df: DataFrame, target: str, columns: Sequence[str]) -> Report:
    """Regress ``target`` on numeric ``columns`` and report each coefficient's significance.

    Only complete rows are used. Each term gets a classical standard error and t-statistic. Each
    column also gets a variance inflation factor (VIF), 1 / (1 - R2) from regressing it on the other
    columns. All estimates are null unless the solution is unique and rows outnumber terms.
    """
    rows = df.filter(all_finite(target, *columns)).withColumn(
        "label", F.col(quoted(target))
    )
    summary = summarise(rows.withColumn("part", F.lit(TRAIN)), Features(tuple(columns)))
    if summary is None:
        raise ValueError(
            f"At most {MAX_NUMERIC_FEATURES} columns can be judged together."
        )
    trainer = LeastSquaresTrainer(summary)
    terms = [INTERCEPT, *columns]
    model = fit_single_model(trainer, [TRAIN])
    ((n_rows, mse, _),) = trainer.evaluate([model], [TRAIN])
    if n_rows <= len(terms) or not model.is_unique:
        return Report(
            _SCHEMA, [(term, n_rows, None, None, None, None) for term in terms]
        )

    moments = summary.moments(model.design, [TRAIN])
    scale = moments.deviations[1:]
    offsets = moments.means[CONSTANT, FIRST_TERM:]
    covariance = moments.means[FIRST_TERM:, FIRST_TERM:] - np.outer(offsets, offsets)
    precision = np.linalg.inv(covariance / np.outer(scale, scale))
    vifs = np.diag(precision).clip(min=1)
    scaled_means = (moments.origins[1:] + offsets) / scale
    variance_factors = np.append(
        1 + scaled_means @ precision @ scaled_means, vifs / scale**2
    )
    std_errors = np.sqrt(variance_factors * mse / (n_rows - len(terms))).tolist()
    term_stats = zip(
        model.coefficients().rows, std_errors, [None, *vifs.tolist()], strict=True
    )
    rows = [
        (
            term,
            n_rows,
            weight,
            std_error,
            weight / std_error if std_error else None,
            vif,
        )
        for (term, weight), std_error, vif in term_stats
    ]
    return Report(_SCHEMA, rows)
