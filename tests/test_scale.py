"""Tests that large-data code paths return the same results and query plans stay efficient."""

import re

import pytest
from pyspark.sql import functions as F

from rowcast.models import terms
from rowcast.operators import bounded, correlation, encoding, lookup, ordering
from rowcast.operators.bounded import checkpoint_and_measure, collect_bounded
from rowcast.plans.exports import loading
from rowcast.plans.houses import examples as house_examples
from rowcast.plans.houses import pricing, screening
from rowcast.plans.houses import saved_models as house_models
from rowcast.plans.subscribers import examples as subscriber_examples
from rowcast.plans.subscribers import saved_models as subscriber_models
from rowcast.plans.trials import examples as trial_examples
from rowcast.plans.trials import profile as trial_profile
from rowcast.plans.trials import saved_models as trial_models
from rowcast.session import settings
from rowcast.streaming import jobs as streams
from tests.compare import assert_matches_sql, physical_plan
from tests.test_queries_match_sql import SQL_BY_QUERY


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Lower every size threshold so the test tables trigger the large-data code paths."""
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 2)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(encoding, "MAX_LOCAL_CATEGORIES", 2)
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 40)
    monkeypatch.setattr(terms, "MAX_INLINE_TERMS", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [
        loading.house_csv_load,
        house_examples.house_category_dictionaries,
        house_models.house_price_scores,
        house_models.house_largest_errors,
        subscriber_examples.subscriber_one_hot_rows,
        subscriber_models.inactivity_ranking_quality,
        trial_examples.trial_country_code_lookup,
        trial_profile.trial_best_cutoffs,
        streams.stream_trial_csv_ingest,
        streams.stream_latest_risk_upsert,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_above_size_thresholds(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_BY_QUERY[query])


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_join_key_with_duplicate_rows_is_salted_across_partitions(spark):
    skewed_df = spark.range(0, 3200, numPartitions=32).selectExpr("0L AS id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup.join_lookup(
            skewed_df, spark.range(5).selectExpr("id", "-id AS other"), ["id"]
        )
        sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 3200
    assert max(sizes) < 3200 / 3


def test_size_checks_measure_rows_and_bytes(spark):
    df = spark.range(10).selectExpr("repeat('x', 1000) AS text")
    _, n_rows, n_bytes = checkpoint_and_measure(df)
    assert n_rows == 10
    assert 10_000 <= n_bytes <= 11_000
    with pytest.raises(ValueError, match="more than 9 texts"):
        collect_bounded(df, 9, "texts")


@pytest.mark.parametrize(
    "fetch_small", [bounded.fetch_if_small, bounded.fetch_table_if_small]
)
def test_fetch_enforces_total_byte_limit(spark, monkeypatch, fetch_small):
    monkeypatch.setattr(bounded, "MAX_FETCH_BYTES", 3000)
    df = spark.range(10).selectExpr("repeat('x', if(id < 2, 2000, 1)) AS text")
    assert fetch_small(df, 100) is None
    assert len(fetch_small(df.filter("id > 0"), 100)) == 9


@pytest.mark.parametrize(
    "query",
    [
        house_models.house_price_scores,
        pricing.house_price_regression,
        subscriber_examples.subscriber_one_hot_rows,
        subscriber_models.subscriber_inactivity_scores,
        trial_models.trial_conversion_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_scoring_and_encoding_use_one_scan_without_shuffle_or_python_udfs(
    spark, small_dir, query
):
    plan = physical_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        house_examples.house_frozen_feature_vectors,
        house_models.house_price_scores,
        screening.house_feature_screening,
        trial_models.trial_conversion_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_codegen_methods_stay_within_jit_size_limit(spark, small_dir, query, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


@pytest.mark.parametrize(
    ("query", "stacks_rows"),
    [
        (screening.house_feature_screening, False),
        (screening.house_pairwise_correlations, True),
    ],
)
def test_correlation_matrix_uses_two_scans_within_jit_size_limit(
    spark, small_dir, monkeypatch, capsys, query, stacks_rows
):
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: df.explain("codegen") or original_collect(df)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, small_dir)
    codegen_output = capsys.readouterr().out
    assert codegen_output.count("WholeStageCodegen subtrees") == 2
    assert ("Generate " in codegen_output) == stacks_rows
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) <= 8000


def test_target_correlations_aggregate_once_by_column_index(spark):
    df = spark.range(9).selectExpr("id", "id % 2 AS a", "id % 3 AS b", "id % 4 AS g")
    plan = physical_plan(
        correlation.target_correlations(df, "id", ["a", "b"], by=["g"])
    )
    assert re.findall(r"hashpartitioning\(g#\w+, (\w+)", plan) == ["_column_no"]


def test_metrics_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(
            subscriber_models.inactivity_confusion_counts(spark, small_dir)
        )
    assert plan.count("Exchange") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(is_cancelled", plan)
    assert "subscriber_id" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(subscriber_models.subscribers_most_at_risk(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
