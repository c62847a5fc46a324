"""Tests that approximate quantiles and distinct counts stay within their stated error bounds."""

import numpy as np

from rowcast.operators.profile import approx_distinct_counts, approx_quantiles
from rowcast.plans.houses import sql as house_sql
from rowcast.plans.houses.saved_models import approx_price_error_quantiles
from rowcast.plans.inputs.audits import approx_distinct_values
from rowcast.plans.trials.profile import approx_trial_bin_edges
from tests import brute_force as brute
from tests.compare import connect, physical_plan, sql_to_pandas


def assert_near_rank(
    values: np.ndarray, estimate: float, probability: float, tolerance: float
) -> None:
    nearest = values[np.abs(values - estimate).argmin()]
    assert np.isclose(nearest, estimate, rtol=1e-9)
    assert (values < nearest).mean() <= probability + tolerance
    assert (values <= nearest).mean() >= probability - tolerance


def test_bin_edges(spark, any_dir):
    trials = sql_to_pandas(any_dir, "FROM free_trials")
    edges = sorted(approx_trial_bin_edges(spark, any_dir).collect())
    for feature in brute.TRIAL_NUMERIC_FEATURES:
        values = trials[feature].dropna().to_numpy(dtype=float)
        feature_edges = [edge for edge in edges if edge.feature == feature]
        assert [(edge.edge_no, edge.n_values) for edge in feature_edges] == [
            (edge_no, len(values)) for edge_no in range(1, 32)
        ]
        assert (np.diff([edge.edge for edge in feature_edges]) >= 0).all()
        for edge in feature_edges:
            assert_near_rank(values, edge.edge, edge.edge_no / 32, 0.002)


def test_price_error_quantiles(spark, any_dir):
    grouped_errors = sql_to_pandas(
        any_dir,
        f"""SELECT model_name, grade, abs(price - prediction) AS miss
        FROM ({house_sql.PRICE_SCORES_SQL})
        JOIN (SELECT DISTINCT * FROM house_sales) USING (sale_id)
        WHERE isfinite(miss) AND grade IS NOT NULL""",
    ).groupby(["model_name", "grade"])
    quantiles = approx_price_error_quantiles(spark, any_dir).collect()
    expected_keys = [
        (*group, percent) for group in grouped_errors.groups for percent in (50, 90, 99)
    ]
    assert sorted(row[:3] for row in quantiles) == sorted(expected_keys)
    for row in quantiles:
        abs_errors = grouped_errors.get_group(row[:2]).miss.to_numpy()
        assert row.n_rows == len(abs_errors)
        assert_near_rank(abs_errors, row.abs_error, row.quantile_pct / 100, 0.005)


def test_quantile_sketches_of_skewed_sorted_partitions_merge_in_two_stages(
    spark, monkeypatch
):
    monkeypatch.setattr("rowcast.operators.profile.SKETCH_MERGERS", 5)
    df = spark.range(0, 120_000, numPartitions=12).where("id % (1 + id DIV 9000) = 0")
    values = np.array(df.collect())[:, 0]
    probabilities = [0.0, 0.01, 0.3, 0.5, 0.97, 1.0]
    quantiles = approx_quantiles(df, "id", probabilities, rank_error=0.002)
    assert "SPARK_PARTITION_ID" in physical_plan(quantiles)
    for row, probability in zip(quantiles.collect(), probabilities, strict=True):
        assert row.n_values == len(values)
        assert_near_rank(values, row.quantile, probability, 0.002)


def test_distinct_values(spark, any_dir):
    estimates = approx_distinct_values(spark, any_dir).collect()
    assert len(estimates) == 46
    with connect(any_dir) as connection:
        for table, column, n_values, n_distinct in estimates:
            count_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
            ((exact_count, exact_distinct),) = connection.sql(count_sql).fetchall()
            assert n_values == exact_count
            assert abs(n_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_distinct_estimate_ignores_duplicates_and_partitioning(spark):
    ids = spark.range(0, 200_000, numPartitions=1)
    duplicated_ids = ids.union(ids).repartition(9)
    baseline, with_duplicates = (
        approx_distinct_counts(df).first() for df in (ids, duplicated_ids)
    )
    assert baseline.n_distinct == with_duplicates.n_distinct
    assert abs(baseline.n_distinct - 200_000) < 10_000


def test_distinct_count_is_zero_for_all_null_or_empty_column(spark):
    null_df = spark.range(3).selectExpr("string(NULL) AS blank")
    for df in (null_df, null_df.where("false")):
        assert approx_distinct_counts(df).collect() == [("blank", 0, 0)]
