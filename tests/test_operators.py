"""Tests for DataFrame operators, using small fixtures and Spark's own statistics and encoders."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from rowcast.models.fitted import Confusion
from rowcast.operators import (
    correlation,
    cutoffs,
    encoding,
    metrics,
    ordering,
    profile,
    selection,
)
from rowcast.operators.encoding import Codebook, Features
from rowcast.operators.split import Split
from rowcast.operators.validation import Check, first_failure_reason, filter_valid_rows
from rowcast.reports import create_local_df
from rowcast.sources.tables import read_table
from tests.compare import assert_same_rows


def collect_column(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_describe_skips_missing_values_and_parses_numeric_strings(spark):
    rows = [
        (2.0, "1", True),
        (math.nan, "3.0", None),
        (7.0, " 5", None),
        (8.0, "", None),
    ]
    summary_df = profile.describe(
        create_local_df(spark, rows, "x double, `a.b` string, flag boolean")
    )
    expected = [
        ("x", 3, 5.666667, 3.214550, "2.0", "8.0"),
        ("a.b", 4, 2.0, 2**0.5, "", "3.0"),
    ]
    assert_same_rows(summary_df.collect(), expected, 1e-6)


def test_describe_preserves_bigint_precision(spark):
    (id_stats,) = profile.describe(
        create_local_df(spark, [(2**63 - 1,), (9,)], "id bigint")
    ).collect()
    assert (id_stats.min_text, id_stats.max_text) == ("9", "9223372036854775807")


def test_correlations_support_zero_fill_and_pairwise_deletion(spark):
    df = create_local_df(spark, [(1, 2), (2, None), (3, 7), (4, 8)], "x int, y int")
    (row,) = correlation.target_correlations(df, "y", ["x"]).collect()
    assert row[1:] == pytest.approx((4, 0.835658, 3, 0.984324), abs=1e-6)
    assert row.r_zero == pytest.approx(df.stat.corr("x", "y"))
    for missing, expected in (("zero", row.r_zero), ("pairwise", row.r_pairwise)):
        matrix = correlation.correlation_array(df, ["x", "y"], missing)
        assert matrix.ravel() == pytest.approx([1, expected, expected, 1])


def test_correlation_with_constant_is_null_regardless_of_partitioning(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "id",
        "0.1D AS flat",
        "if(id < 700, id, 0.3D) AS tail",
        "if(id >= 700, id, NULL) AS late",
    )
    assert collect_column(
        correlation.target_correlations(df, "id", ["flat"]), "r_zero"
    ) == [None]
    pairs = correlation.correlation_matrix(df, df.columns, "pairwise").collect()
    undefined = {
        pair[:2] for pair in pairs if pair.r is None and "flat" not in pair[:2]
    }
    assert undefined == {("tail", "late"), ("late", "tail")}
    assert all(pair.r is None for pair in pairs if "flat" in pair[:2])


def test_correlations_are_numerically_stable_with_large_offset(spark):
    df = spark.range(5000).selectExpr("id % 7 AS x", "id % 7 + id % 5 AS y")
    baseline, shifted = (
        correlation.correlation_array(
            df.withColumn("x", df.x + offset), ["x", "y"], "pairwise"
        )
        for offset in (0, 1e14)
    )
    assert shifted == pytest.approx(baseline, abs=1e-12)


def test_correlation_matrix_supports_more_columns_than_bitmask_width(spark):
    column_exprs = [
        f"nullif(pmod(hash(id, {index}), 9), 0) AS c{index}" for index in range(70)
    ]
    df = spark.range(60).selectExpr(*column_exprs)
    expected = df.toPandas().corr().to_numpy()
    assert correlation.correlation_array(df, df.columns, "pairwise") == pytest.approx(
        expected
    )


def test_feature_selection_skips_collinear_and_constant_columns(spark):
    df = spark.range(200).selectExpr(
        "id AS b",
        "3 * id AS a",
        "1 AS flat",
        "id % 2 AS odd",
        "id + 40 * (id % 2) AS y",
    )
    candidates = ["b", "a", "flat", "odd"]
    selected_df = selection.forward_selection(df, "y", candidates)
    assert collect_column(selected_df, "column_name") == ["a", "odd"]
    assert selection.forward_selection(df, "flat", ["a", "b"]).isEmpty()
    assert selection.screen_features(df, "y", candidates).drop("r").collect() == [
        ("a", 1, "kept", None),
        ("b", 2, "redundant", "a"),
        ("odd", 3, "kept", None),
        ("flat", 4, "weak", None),
    ]


def test_null_check_result_fails_validation(spark):
    rows = [(False, 1), (True, None), (None, 1), (False, None)]
    df = create_local_df(spark, rows, "gone boolean, n int")
    checks = [Check("not_active", "NOT gone"), Check("no_number", "n > 0")]
    assert filter_valid_rows(df, checks).collect() == [(False, 1)]
    reasons = collect_column(df, first_failure_reason(checks, F.lit("ok")))
    assert reasons == ["ok", "not_active", "not_active", "no_number"]


def test_portable_split_buckets_match_md5(spark):
    assert collect_column(spark.range(3), Split("id").bucket()) == [8935, 7868, 4695]


@pytest.mark.parametrize("portable", [True, False])
def test_nested_split_has_expected_sizes_and_ignores_partitioning(spark, portable):
    split = Split("id", holdout=0.2, validation=0.25, portable=portable)
    split_df, repartitioned_df = (
        ids.select("id", split.part().alias("part"), split.side().alias("side"))
        for ids in (spark.range(20_000), spark.range(30_000).repartition(11))
    )
    sizes = {
        row[:2]: row["count"]
        for row in split_df.groupBy("part", "side").count().collect()
    }
    expected = {
        ("fit", "train"): 12_000,
        ("validation", "train"): 4000,
        ("holdout",) * 2: 4000,
    }
    assert sizes == pytest.approx(expected, rel=0.05)
    assert split_df.exceptAll(repartitioned_df).isEmpty()


def test_null_split_key_raises(spark):
    with pytest.raises(PySparkException, match="null id"):
        collect_column(
            create_local_df(spark, [(None,)], "id int"), Split("id", holdout=0.5).side()
        )


def test_categories_are_ordered_by_frequency_then_lexicographically(spark):
    rows = [("😀", 10), ("～", 2), ("c", 3), ("c", 3), (None, None)]
    codebook = Codebook.learn(
        create_local_df(spark, rows, "s string, n int"), ["s", "n"]
    )
    assert codebook.categories() == {"s": ("c", "～", "😀"), "n": ("3", "10", "2")}


def test_integer_category_matches_only_its_canonical_string(spark):
    categories = ["007", "7.0", "+7", "-0", "7\n", "9" * 30, "4294967303", "-7", "0"]
    df = create_local_df(spark, [(7,), (-7,), (0,), (None,)], "n int")
    assert collect_column(
        Codebook.of(spark, {"n": categories}).encode(df), "n_code"
    ) == [None, 7, 8, None]


def test_unseen_categories_encode_as_zeros_or_raise_in_error_mode(spark):
    codebook = Codebook.of(spark, {"s": ["c", "a", "b"]})
    df = create_local_df(spark, [("c",), ("a",), ("b",), ("z",), (None,)], "s string")
    vectors = encoding.dense_vectors(df, Features(("s",), ("s",)), codebook)
    assert collect_column(vectors, "features") == [
        [1, 0],
        [0, 1],
        [0, 0],
        [0, 0],
        [0, 0],
    ]
    assert collect_column(codebook.decode(vectors, "s"), "s") == [
        "c",
        "a",
        "b",
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="Unseen s: z"):
        codebook.encode(df, unseen="error").collect()


@pytest.mark.parametrize("assemble", [encoding.dense_vectors, encoding.sparse_vectors])
def test_vector_assembly_rejects_null_numeric_features(spark, assemble):
    df = create_local_df(spark, [(None,)], "n int")
    with pytest.raises(PySparkException, match="null n"):
        assemble(df, Features(("n",)), Codebook.learn(df, [])).collect()


def test_feature_vectors_match_mllib_pipeline(spark, small_dir):
    sales = read_table(spark, small_dir, "house_sales").dropna()
    features = Features(
        ("floors", "grade", "zipcode", "waterfront"), ("grade", "zipcode")
    )
    stages = [
        StringIndexer(inputCols=["grade", "zipcode"], outputCols=["g", "z"]),
        OneHotEncoder(inputCols=["g", "z"], outputCols=["g_hot", "z_hot"]),
        VectorAssembler(
            inputCols=["floors", "g_hot", "z_hot", "waterfront"], outputCol="features"
        ),
    ]
    expected = collect_column(
        Pipeline(stages=stages).fit(sales).transform(sales), "features"
    )

    codebook = Codebook.learn(sales, features.categorical)
    vectors = encoding.assemble_feature_vectors(
        codebook.encode(sales), features, codebook.sizes
    )
    assert collect_column(vectors, "features") == expected
    arrays = encoding.dense_vectors(sales, features, codebook)
    assert collect_column(arrays, "features") == [
        vector.toArray().tolist() for vector in expected
    ]


def test_bin_edges_are_exact_quantiles_or_distinct_values(spark):
    df = spark.range(1, 101).selectExpr(
        "id", "if(id = 1, -5, 0) AS rare", "int(NULL) AS blank"
    )
    expected = {"id": [25, 50, 75, 100], "rare": [-5, 0], "blank": []}
    assert cutoffs.bin_edges(df, df.columns, n_bins=4) == expected


def test_best_cutoffs_breaks_ties_by_smallest_value(spark):
    df = create_local_df(spark, [(1, 0), (2, 1), (3, 1), (4, 0)], "x int, y int")
    assert_same_rows(
        cutoffs.best_cutoffs(df, ["x"], "y").collect(), [("x", 1, 1 / 6, 1, 3)]
    )


def test_latest_per_key_treats_null_as_oldest(spark):
    rows = [
        (1, None, 9, "a"),
        (1, 5, 1, "b"),
        (1, 5, 2, "c"),
        (1, 5, 2, "c"),
        (2, None, 3, "d"),
    ]
    df = create_local_df(spark, rows, "key int, day int, id int, note string")
    latest_df = ordering.latest_per_key(df, ["key"], ["day", "id"])
    assert_same_rows(latest_df.collect(), [rows[2], rows[4]])


def test_top_k_distinct_deduplicates_and_breaks_ties_by_key(spark):
    large_group = spark.range(3000).selectExpr(
        "'many' AS g", "id % 1000 AS key", "id % 1000 div 10 AS s"
    )
    small_group = spark.range(4).selectExpr("'few'", "7", "1")
    top_df = ordering.top_k_distinct(
        large_group.union(small_group), ["g"], "s", "key", 2, "rank"
    )
    assert_same_rows(
        top_df.collect(), [("many", 990, 99, 1), ("many", 991, 99, 2), ("few", 7, 1, 1)]
    )


def test_regression_metrics(spark):
    scored_df = create_local_df(
        spark, [(1, 1), (2, 2), (3, 3), (4, 8)], "label int, prediction int"
    )
    assert_same_rows(
        metrics.regression_metrics(scored_df).collect(), [(4, 1.0, 4.0, 2.0, -2.2)]
    )
    assert (
        metrics.regression_metrics(scored_df.withColumn("label", F.lit(0.1))).first().r2
        is None
    )


def test_classification_metrics_match_confusion_matrix(spark):
    confusion = Confusion(1290, 141, 175, 394)
    scored_df = (
        confusion.counts()
        .to_frame(spark)
        .selectExpr("*", "explode(sequence(1, n_rows))")
    )
    expected = (2000, 0.842, 0.692443, 0.736449)
    assert_same_rows(
        metrics.classification_metrics(scored_df).collect(), [expected], 1e-6
    )
    actual = (
        confusion.n_rows,
        confusion.accuracy,
        confusion.recall,
        confusion.precision,
        confusion.r2,
    )
    assert actual == pytest.approx((*expected, 0.223815), abs=1e-6)
    rates = [
        (0, 1431, 0.901468, 0.307557, 0.880546),
        (1, 569, 0.692443, 0.098532, 0.736449),
    ]
    assert_same_rows(metrics.rates_by_label(scored_df).collect(), rates, 1e-6)
    assert_same_rows(
        confusion.rates().rows, [(row[0], *row[2:4]) for row in rates], 1e-6
    )


def test_rates_are_null_for_absent_label(spark):
    scored_df = create_local_df(spark, [(0, 0), (0, 1)], "label int, prediction int")
    expected = [(0, 2, 0.5, None, 1.0), (1, 0, None, 0.5, 0.0)]
    assert_same_rows(metrics.rates_by_label(scored_df).collect(), expected)


def test_auc_matches_unbinned_evaluator_and_log_loss_is_finite(spark):
    scored_df = spark.range(500).selectExpr(
        "int(id % 3 = 0) label", "(id % 12 - 5) * 1e5D score"
    )
    quality = metrics.ranking_quality(scored_df).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert quality.auc == pytest.approx(evaluator.evaluate(scored_df))
    assert math.isfinite(quality.log_loss)
