"""DuckDB queries for each streaming job's expected output once all input has been processed."""

from rowcast.plans.exports.sql import SPLIT_LINES, typed_rows_sql
from rowcast.plans.houses.sql import SCREENED_COLUMNS
from rowcast.plans.shared_sql import finite_or, linear_scores, pearson, union_all
from rowcast.plans.subscribers.sql import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SNAPSHOTS,
)
from rowcast.plans.trials.sql import SCORED_TRIALS
from rowcast.streaming.jobs import TRIAL_FEED_COLUMNS

INGESTED_TRIALS_SQL = f"""
WITH {SPLIT_LINES},
by_position AS (SELECT *, {list(TRIAL_FEED_COLUMNS)} AS header FROM lines WHERE feed = 'trials')
SELECT file_id, line_no, trial_id, coalesce(country_group, 'OTHER') AS country_group, rebill_period,
    chapter_access_count, seconds_watched, if(payments_made >= 1, 1, 0) AS label
FROM ({typed_rows_sql("by_position", TRIAL_FEED_COLUMNS)}) LEFT JOIN country_groups USING (country)
"""

LATEST_RISK_SQL = f"""
WITH {SNAPSHOTS}, {linear_scores("latest", "inactivity", NUMERIC_FEATURES, CATEGORICAL_FEATURES)}
SELECT subscriber_id, model_name, observation_id, observation_date,
    is_cancelled IS FALSE AS is_active,
    CASE WHEN is_active AND age IS NOT NULL THEN 1 / (1 + exp(-score)) END AS probability
FROM scored
"""

DAILY_ACCURACY_SQL = f"""
WITH RECURSIVE {SCORED_TRIALS}
SELECT model_name, (started_at AT TIME ZONE 'UTC')::DATE AS start_day, count(*) AS n_trials,
    sum(label)::BIGINT AS n_converted, sum(prediction)::BIGINT AS n_predicted,
    avg((prediction = label)::INT) AS accuracy
FROM (SELECT DISTINCT model_name, trial_id, started_at, label, prediction FROM scored)
WHERE started_at IS NOT NULL GROUP BY ALL
"""

HOUSE_STATISTICS_SQL = union_all(
    f"""SELECT '{column}' AS column_name, count(x) AS n_values, avg(x) AS mean,
        stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value,
        {pearson("coalesce(x, 0)", "y")} AS r_price
    FROM (
        SELECT {finite_or(column, "NULL")} AS x, {finite_or("price", "0")} AS y FROM house_sales
    )""" for column in SCREENED_COLUMNS
)
