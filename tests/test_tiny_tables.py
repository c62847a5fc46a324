"""Every query runs on empty tables, and model-fitting queries also run on single-row tables."""

import pytest

from rowcast.cli import find_queries
from tests.compare import assert_matches_sql
from tests.test_queries_match_sql import SQL_BY_QUERY

QUERIES = find_queries()

# These queries list columns, hyperparameters or saved leaves, so they return rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_values": 46,
    "house_best_settings": 1,
    "house_coefficient_significance": 11,
    "house_feature_screening": 21 * 5 + 11 + 49,
    "house_feature_selection": 10,
    "house_pairwise_correlations": 18 * 18,
    "inactivity_grid_search": 18,
    "saved_tree_segments": 145,
    "trial_feature_importance": 3 * 4,
    "trial_holdout_accuracy": 2,
    "trial_tree_size_search": 20,
    "usage_grid_search": 18,
}
END_TO_END_JOBS = {
    "gym_repetition_regression",
    "house_price_regression",
    "subscriber_inactivity_classifier",
    "subscriber_usage_forecast",
    "trial_conversion_models",
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    result = query(spark, empty_dir)
    if query in SQL_BY_QUERY and name not in EMPTY_INPUT_ROW_COUNTS:
        assert_matches_sql(result, empty_dir, SQL_BY_QUERY[query])
    else:
        assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if query not in SQL_BY_QUERY]
)
def test_query_on_single_row_tables(spark, one_row_dir, name):
    rows = QUERIES[name](spark, one_row_dir).collect()
    assert all(value == value for row in rows for value in row), "a figure is NaN"
    if name in END_TO_END_JOBS:
        assert len(rows) == 1
