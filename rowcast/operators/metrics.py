"""Evaluation metrics for scored DataFrames, grouped by the ``by`` columns.

Inputs have a ``label`` column and, depending on the function, a ``prediction``, ``probability`` or
``score`` column. Class labels are 0 and 1. Undefined metrics, such as a rate over zero rows, are
null. The optional ``groups`` DataFrame lists ``by`` values to report even without scored rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.columns import total_log_loss
from rowcast.functions.sqltext import array_of, lookup_by_interval, literal, quoted
from rowcast.operators.ordering import running_totals
from rowcast.reports import create_local_df


def regression_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``bias``, ``mse``, ``rmse`` and ``r2`` for ``prediction``."""
    mse = "avg(error * error)"
    return (
        scored_df.selectExpr("*", "double(prediction) - label AS error")
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(error) AS bias"),
            F.expr(f"{mse} AS mse"),
            F.expr(f"sqrt({mse}) AS rmse"),
            F.expr(
                f"if(min(label) < max(label), 1 - try_divide({mse}, var_pop(label)), NULL) r2"
            ),
        )
    )


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for each observed combination of ``label`` and ``prediction``."""
    return scored_df.groupBy(*by, "label", "prediction").agg(
        F.count("*").alias("n_rows")
    )


def classification_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, and recall and precision of label 1 for ``prediction``."""
    return scored_df.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("try_divide(count_if(label = prediction), count(*)) AS accuracy"),
        F.expr("try_divide(sum(label * prediction), sum(label)) AS recall_rate"),
        F.expr(
            "try_divide(sum(label * prediction), sum(prediction)) AS precision_rate"
        ),
    )


def rates_by_label(
    scored_df: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute one-vs-rest true positive rate, false positive rate and precision for each label."""
    n_label = "if(label = 1, n_positive, n_negative)"
    n_other = "if(label = 1, n_negative, n_positive)"
    true_positives = f"sum(if(prediction = label, {n_label}, 0))"
    false_positives = f"sum(if(prediction = label, {n_other}, 0))"
    return (
        _label_counts(scored_df, by, "prediction", groups)
        .selectExpr("*", "explode(array(0, 1)) AS label")
        .groupBy(*by, "label")
        .agg(
            F.expr(f"sum({n_label}) AS n_rows"),
            F.expr(
                f"try_divide({true_positives}, sum({n_label})) AS true_positive_rate"
            ),
            F.expr(
                f"try_divide({false_positives}, sum({n_other})) AS false_positive_rate"
            ),
            F.expr(
                f"try_divide({true_positives}, {true_positives} + {false_positives}) AS precision_rate"
            ),
        )
    )


def threshold_sweep(
    scored_df: DataFrame,
    threshold_pcts: Sequence[int],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute precision, recall and accuracy, flagging rows above each ``probability`` threshold.

    Rows are binned by how many thresholds they exceed, so each is counted only once regardless of
    the number of thresholds.
    """
    threshold_pcts = sorted(threshold_pcts)
    thresholds = [percent / 100 for percent in threshold_pcts]
    n_exceeded = lookup_by_interval(
        "probability", thresholds, range(len(thresholds) + 1)
    )
    binned_df = scored_df.withColumn("n_exceeded", F.expr(n_exceeded))
    thresholds_sql = array_of(map(literal, threshold_pcts))
    return (
        _label_counts(binned_df, by, "n_exceeded", groups)
        .selectExpr("*", f"posexplode({thresholds_sql}) AS (position, threshold_pct)")
        .selectExpr("*", "position < n_exceeded AS flagged")
        .groupBy(*by, "threshold_pct")
        .agg(
            F.expr("sum(if(flagged, n_positive + n_negative, 0)) AS n_flagged"),
            F.expr("sum(if(flagged, n_positive, 0)) AS n_hits"),
            F.expr("sum(if(flagged, n_positive, n_negative)) AS n_right"),
            F.expr("sum(n_positive) AS n_wanted"),
            F.expr("sum(n_positive + n_negative) AS n_rows"),
        )
        .selectExpr(
            *by,
            "threshold_pct",
            "n_flagged",
            "n_hits",
            "try_divide(n_hits, n_flagged) AS precision_rate",
            "try_divide(n_hits, n_wanted) AS recall_rate",
            "try_divide(n_right, n_rows) AS accuracy",
        )
    )


def ranking_quality(
    scored_df: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute the exact ROC AUC and the log loss of ``score``, given in log-odds.

    Each positive gets full credit for negatives with a lower score and half credit for ties. A
    running total over the distinct scores counts these without materializing the pairs.
    """
    counts_df = _label_counts(scored_df, by, "score", groups)
    return (
        running_totals(counts_df, by, ["score"], ["n_negative"])
        .groupBy(*by)
        .agg(
            F.expr("sum(n_positive) AS positives"),
            F.expr("sum(n_negative) AS negatives"),
            F.expr("sum(n_positive * (n_negative_so_far - n_negative / 2)) AS wins"),
            F.sum(total_log_loss("score", "n_positive", "n_negative")).alias("loss"),
        )
        .selectExpr(
            *by,
            "positives AS n_positive",
            "negatives AS n_negative",
            "try_divide(wins, double(positives) * negatives) AS auc",
            "try_divide(loss, positives + negatives) AS log_loss",
        )
    )


def compare_classifiers(
    scored_df: DataFrame, prediction_cols: Mapping[str, str], weight: str | None = None
) -> DataFrame:
    """Compare models pairwise on the same rows; ``prediction_cols`` maps model names to columns.

    Rows are pre-aggregated by which models predict them correctly, and only those counts are
    expanded into model pairs. The optional ``weight`` column holds frequency weights.
    """
    spark = scored_df.sparkSession
    model_names = sorted(prediction_cols)
    if len(model_names) < 2:
        metrics_schema = "n_rows long, accuracy_a double, accuracy_b double, n_only_a long, n_only_b long"
        return create_local_df(
            spark, [], f"model_a string, model_b string, {metrics_schema}"
        )
    correct_exprs = {
        f"right{i}": f"{quoted(prediction_cols[name])} = label"
        for i, name in enumerate(model_names)
    }
    zero_count_df = spark.range(1).selectExpr(
        f"array_repeat(false, {len(model_names)})", "0L"
    )
    names_sql = array_of(map(literal, model_names))
    return (
        scored_df.groupBy(
            *(F.expr(expr).alias(name) for name, expr in correct_exprs.items())
        )
        .agg(F.sum(weight or F.lit(1)).alias("count"))
        .selectExpr(f"{array_of(correct_exprs)} AS is_right", "count")
        .union(zero_count_df)
        .selectExpr("*", f"explode(sequence(1, {len(model_names) - 1})) AS b")
        .selectExpr("*", "explode(sequence(0, b - 1)) AS a")
        .groupBy(
            F.expr(f"{names_sql}[a] AS model_a"), F.expr(f"{names_sql}[b] AS model_b")
        )
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr(
                "try_divide(sum(if(is_right[a], count, 0)), sum(count)) AS accuracy_a"
            ),
            F.expr(
                "try_divide(sum(if(is_right[b], count, 0)), sum(count)) AS accuracy_b"
            ),
            F.expr("sum(if(is_right[a] AND NOT is_right[b], count, 0)) AS n_only_a"),
            F.expr("sum(if(is_right[b] AND NOT is_right[a], count, 0)) AS n_only_b"),
        )
    )


def _label_counts(
    scored_df: DataFrame, by: Sequence[str], value_col: str, groups: DataFrame | None
) -> DataFrame:
    """Count ``n_positive`` and ``n_negative`` per group and distinct value of ``value_col``."""
    indicators_df = scored_df.selectExpr(
        *by, value_col, "label AS positive", "1 - label AS negative"
    )
    if groups is not None:
        indicators_df = indicators_df.union(groups.selectExpr(*by, "0", "0", "0"))
    return indicators_df.groupBy(*by, value_col).agg(
        F.sum("positive").alias("n_positive"), F.sum("negative").alias("n_negative")
    )
