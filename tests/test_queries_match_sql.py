"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from rowcast.plans.exports import loading
from rowcast.plans.exports import sql as export_sql
from rowcast.plans.gym import repetitions
from rowcast.plans.gym import sql as gym_sql
from rowcast.plans.houses import examples as house_examples
from rowcast.plans.houses import saved_models as house_models
from rowcast.plans.houses import screening
from rowcast.plans.houses import sql as house_sql
from rowcast.plans.inputs import audits
from rowcast.plans.inputs import sql as input_sql
from rowcast.plans.subscribers import examples as subscriber_examples
from rowcast.plans.subscribers import profile as subscriber_profile
from rowcast.plans.subscribers import saved_models as subscriber_models
from rowcast.plans.subscribers import sql as subscriber_sql
from rowcast.plans.trials import examples as trial_examples
from rowcast.plans.trials import profile as trial_profile
from rowcast.plans.trials import saved_models as trial_models
from rowcast.plans.trials import sql as trial_sql
from rowcast.streaming import jobs as streams
from rowcast.streaming import sql as stream_sql
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    screening.house_feature_screening: house_sql.FEATURE_SCREENING_SQL,
    loading.house_csv_load: export_sql.HOUSE_LOAD_SQL,
    loading.house_csv_valuation: export_sql.HOUSE_VALUATION_SQL,
    loading.subscriber_csv_multi_load: export_sql.SUBSCRIBER_LOAD_SQL,
    loading.csv_inferred_schemas: export_sql.INFERRED_SCHEMAS_SQL,
    loading.csv_file_audit: export_sql.FILE_AUDIT_SQL,
    audits.table_schema_report: input_sql.SCHEMA_REPORT_SQL,
    audits.model_input_validation: input_sql.INPUT_VALIDATION_SQL,
    subscriber_examples.subscriber_labelled_examples: subscriber_sql.LABELLED_EXAMPLES_SQL,
    house_examples.house_ratio_examples: house_sql.RATIO_EXAMPLES_SQL,
    trial_examples.trial_labelled_examples: trial_sql.LABELLED_EXAMPLES_SQL,
    audits.country_grouping_by_name: input_sql.COUNTRY_GROUPING_SQL,
    subscriber_profile.subscriber_column_summary: subscriber_sql.COLUMN_SUMMARY_SQL,
    subscriber_profile.subscriber_target_correlations: subscriber_sql.TARGET_CORRELATIONS_SQL,
    screening.house_pairwise_correlations: house_sql.PAIRWISE_CORRELATIONS_SQL,
    screening.house_indicator_correlations: house_sql.INDICATOR_CORRELATIONS_SQL,
    screening.house_correlations_by_zipcode: house_sql.CORRELATIONS_BY_ZIPCODE_SQL,
    trial_profile.trial_conversion_by_segment: trial_sql.CONVERSION_BY_SEGMENT_SQL,
    trial_profile.trial_best_cutoffs: trial_sql.BEST_CUTOFFS_SQL,
    subscriber_profile.subscriber_unseen_categories: subscriber_sql.UNSEEN_CATEGORIES_SQL,
    house_examples.house_holdout_split: house_sql.HOLDOUT_SPLIT_SQL,
    subscriber_profile.subscriber_split_balance: subscriber_sql.SPLIT_BALANCE_SQL,
    trial_examples.trial_country_code_lookup: trial_sql.COUNTRY_CODE_LOOKUP_SQL,
    house_examples.house_category_dictionaries: house_sql.CATEGORY_DICTIONARIES_SQL,
    subscriber_examples.subscriber_one_hot_rows: subscriber_sql.ONE_HOT_ROWS_SQL,
    repetitions.gym_feature_vectors: gym_sql.FEATURE_VECTORS_SQL,
    house_examples.house_frozen_feature_vectors: house_sql.FROZEN_FEATURE_VECTORS_SQL,
    house_models.house_price_scores: house_sql.PRICE_SCORES_SQL,
    subscriber_models.subscriber_inactivity_scores: subscriber_sql.INACTIVITY_SCORES_SQL,
    trial_models.trial_conversion_scores: trial_sql.CONVERSION_SCORES_SQL,
    subscriber_models.subscribers_most_at_risk: subscriber_sql.MOST_AT_RISK_SQL,
    house_models.house_largest_errors: house_sql.LARGEST_ERRORS_SQL,
    subscriber_models.usage_forecast_by_market: subscriber_sql.FORECAST_BY_MARKET_SQL,
    subscriber_models.usage_model_metrics: subscriber_sql.USAGE_MODEL_METRICS_SQL,
    house_models.house_errors_by_zipcode: house_sql.ERRORS_BY_ZIPCODE_SQL,
    subscriber_models.inactivity_confusion_counts: subscriber_sql.CONFUSION_COUNTS_SQL,
    subscriber_models.inactivity_rates_by_label: subscriber_sql.RATES_BY_LABEL_SQL,
    subscriber_models.inactivity_monthly_accuracy: subscriber_sql.MONTHLY_ACCURACY_SQL,
    trial_models.trial_model_comparison: trial_sql.MODEL_COMPARISON_SQL,
    subscriber_models.inactivity_threshold_sweep: subscriber_sql.THRESHOLD_SWEEP_SQL,
    subscriber_models.inactivity_ranking_quality: subscriber_sql.RANKING_QUALITY_SQL,
    streams.stream_trial_csv_ingest: stream_sql.INGESTED_TRIALS_SQL,
    streams.stream_latest_risk_upsert: stream_sql.LATEST_RISK_SQL,
    streams.stream_trial_daily_accuracy: stream_sql.DAILY_ACCURACY_SQL,
    streams.stream_house_screening: stream_sql.HOUSE_STATISTICS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), any_dir, SQL_BY_QUERY[query])


def test_saved_tree_segments_match_sql_ignoring_rule_text(spark, any_dir):
    segments = trial_models.saved_tree_segments(spark, any_dir).drop("rule_text")
    assert_matches_sql(segments, any_dir, trial_sql.SEGMENT_COUNTS_SQL)
