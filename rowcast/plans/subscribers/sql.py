"""DuckDB equivalents of the subscription queries that can be expressed in SQL."""

from rowcast.plans.shared_sql import (
    bucket,
    category_codes,
    linear_scores,
    pearson,
    r2,
    share,
    union_all,
)
from rowcast.sources.tables import COLUMN_TYPES

NUMERIC_FEATURES = ["first_sub", "age", "all_time_views", "last_month_views"]
CATEGORICAL_FEATURES = ["payment_method_type", "country", "rebill_period_in_months"]

SNAPSHOTS = """
filled AS (
    SELECT * REPLACE (
            coalesce(first_sub, 0) AS first_sub,
            coalesce(all_time_views, 0) AS all_time_views,
            coalesce(last_month_views, 0) AS last_month_views,
            coalesce(next_month_views, 0) AS next_month_views
        ),
        if(next_month_views > 0, 0, 1) AS inactive,
        date_trunc('month', observation_date)::DATE AS month_start
    FROM chapter_views
),
active AS (SELECT * FROM filled WHERE NOT is_cancelled),
used AS (SELECT * FROM active WHERE age IS NOT NULL),
latest AS (
    SELECT * FROM filled QUALIFY 1 = row_number() OVER (
        PARTITION BY subscriber_id ORDER BY observation_date DESC NULLS LAST, observation_id DESC
    )
)"""
_FORECASTS = f"{SNAPSHOTS}, {linear_scores('used', 'usage', NUMERIC_FEATURES, CATEGORICAL_FEATURES)}"
_RISKS = f"""{SNAPSHOTS}, {linear_scores("used", "inactivity", NUMERIC_FEATURES, CATEGORICAL_FEATURES)},
risks AS (
    SELECT *, 1 / (1 + exp(-score)) AS probability, (score > 0)::INT AS prediction FROM scored
)"""

LABELLED_EXAMPLES_SQL = f"""
WITH {SNAPSHOTS}
SELECT observation_id, {", ".join(CATEGORICAL_FEATURES + NUMERIC_FEATURES)},
    next_month_views AS views_label, inactive AS inactive_label
FROM active
"""

ONE_HOT_ROWS_SQL = f"""
WITH {SNAPSHOTS},
codes AS ({category_codes("active", CATEGORICAL_FEATURES)}),
slots AS (
    SELECT column_name, code,
        row_number() OVER (ORDER BY list_position({CATEGORICAL_FEATURES}, column_name), code)::INT - 1 AS slot
    FROM codes WHERE code < n_codes - 1
),
book AS (SELECT * FROM codes LEFT JOIN slots USING (column_name, code))
SELECT observation_id, p.code AS payment_code, c.code AS country_code, r.code AS rebill_code,
    (SELECT count(*)::INT FROM slots) AS n_slots,
    [s FOR s IN [p.slot, c.slot, r.slot] IF s IS NOT NULL] AS hot_slots
FROM active
LEFT JOIN book p ON p.column_name = 'payment_method_type' AND p.category = payment_method_type
LEFT JOIN book c ON c.column_name = 'country' AND c.category = country
LEFT JOIN book r
    ON r.column_name = 'rebill_period_in_months' AND r.category = rebill_period_in_months::VARCHAR
"""

COLUMN_SUMMARY_SQL = union_all(
    f"""SELECT '{column}' AS column_name, count(x) AS n_values, avg(number) AS mean,
        stddev_samp(number) AS stddev, min(x)::VARCHAR AS min_text, max(x)::VARCHAR AS max_text
    FROM (
        SELECT {column} AS x,
            if(regexp_full_match(x::VARCHAR, '-?[0-9]+([.][0-9]+)?'), try_cast(x AS DOUBLE), NULL)
                AS number
        FROM chapter_views
    )"""
    for column in COLUMN_TYPES["chapter_views"]
    if column not in ("observation_date", "is_cancelled")
)

TARGET_CORRELATIONS_SQL = union_all(
    f"""SELECT '{column}' AS column_name,
        {pearson(f"coalesce({column}, 0)", "coalesce(next_month_views, 0)")} AS r_zero,
        regr_count({column}, next_month_views)::BIGINT AS n_pairs,
        {pearson(column, "next_month_views")} AS r_pairwise
    FROM chapter_views WHERE NOT is_cancelled"""
    for column in ["rebill_period_in_months", *NUMERIC_FEATURES, "next_month_views"]
)

UNSEEN_CATEGORIES_SQL = f"""
WITH {SNAPSHOTS},
stacked AS (
    SELECT month_start, unnest({CATEGORICAL_FEATURES}) AS column_name,
        unnest([payment_method_type, country, rebill_period_in_months::VARCHAR]) AS category
    FROM active WHERE month_start IS NOT NULL
),
firsts AS (SELECT column_name, category, min(month_start) AS first_month FROM stacked GROUP BY ALL)
SELECT month_start, column_name, count(*) AS n_rows, count(*) - count(category) AS n_nulls,
    count(*) FILTER (month_start = first_month) AS n_unseen_rows,
    count(DISTINCT category) FILTER (month_start = first_month) AS n_unseen_values
FROM stacked LEFT JOIN firsts USING (column_name, category) GROUP BY month_start, column_name
"""

SPLIT_BALANCE_SQL = f"""
WITH {SNAPSHOTS},
sides AS (
    SELECT *, CASE WHEN {bucket("observation_id", 42)} >= 9000 THEN 'holdout'
        WHEN {bucket("observation_id", 43)} >= 9000 THEN 'validation' ELSE 'fit' END AS split_name
    FROM active
),
marked AS (SELECT *, bool_or(split_name = 'fit') OVER (PARTITION BY subscriber_id) fit FROM sides)
SELECT split_name, count(*) AS n_rows, avg(next_month_views) AS mean_views,
    avg(inactive) AS inactive_share, count(DISTINCT subscriber_id) AS n_subscribers,
    count(DISTINCT subscriber_id) FILTER (fit) AS n_also_in_fit
FROM marked GROUP BY split_name
"""

FORECAST_BY_MARKET_SQL = f"""
WITH {_FORECASTS}
SELECT model_name, month_start, coalesce(country_group, 'OTHER') AS country_group,
    count(*) AS n_rows, sum(score) AS forecast_views, sum(next_month_views)::BIGINT AS actual_views
FROM scored LEFT JOIN country_groups USING (country) WHERE month_start IS NOT NULL GROUP BY ALL
"""

USAGE_MODEL_METRICS_SQL = f"""
WITH {_FORECASTS},
errors AS (
    SELECT model_name, count(*) AS n_rows, avg((score - next_month_views) ^ 2) AS mse,
        sqrt(mse) AS rmse, {r2("score", "next_month_views")} AS r2
    FROM scored GROUP BY model_name
)
SELECT *, row_number() OVER (ORDER BY mse, model_name)::INT AS model_rank FROM errors
"""

INACTIVITY_SCORES_SQL = f"""
WITH {_RISKS} SELECT observation_id, model_name, score, probability, prediction FROM risks
"""

MOST_AT_RISK_SQL = f"""
WITH {SNAPSHOTS}, {linear_scores("latest", "inactivity", NUMERIC_FEATURES, CATEGORICAL_FEATURES)},
grouped AS (
    SELECT scored.*, coalesce(country_group, 'OTHER') AS country_group
    FROM scored LEFT JOIN country_groups USING (country) WHERE NOT is_cancelled AND age IS NOT NULL
)
SELECT model_name, country_group,
    row_number() OVER (PARTITION BY model_name, country_group ORDER BY score DESC, subscriber_id)
        ::INT AS risk_rank,
    subscriber_id, 1 / (1 + exp(-score)) AS probability
FROM grouped QUALIFY risk_rank <= 20
"""

CONFUSION_COUNTS_SQL = f"""
WITH {_RISKS}
SELECT model_name, inactive AS label, prediction, count(*) AS n_rows FROM risks GROUP BY ALL
"""

RATES_BY_LABEL_SQL = f"""
WITH {_RISKS}
SELECT model_name, label, count(*) FILTER (inactive = label) AS n_rows,
    {share("prediction = label", "inactive = label")} AS true_positive_rate,
    {share("prediction = label", "inactive != label")} AS false_positive_rate,
    {share("inactive = label", "prediction = label")} AS precision_rate
FROM (SELECT model_name, unnest([0, 1]) AS label FROM models) LEFT JOIN risks USING (model_name)
GROUP BY model_name, label
"""

MONTHLY_ACCURACY_SQL = f"""
WITH {_RISKS}
SELECT model_name, month_start, count(*) AS n_rows, avg((prediction = inactive)::INT) AS accuracy,
    {share("prediction = 1", "inactive = 1")} AS recall_rate,
    {share("inactive = 1", "prediction = 1")} AS precision_rate
FROM risks WHERE month_start IS NOT NULL GROUP BY model_name, month_start
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_RISKS},
judged AS (
    SELECT model_name, threshold_pct, inactive, probability > threshold_pct / 100 AS flagged
    FROM (SELECT model_name, unnest(range(5, 100, 5))::INT AS threshold_pct FROM models)
    LEFT JOIN risks USING (model_name)
)
SELECT model_name, threshold_pct, count(*) FILTER (flagged) AS n_flagged,
    count(*) FILTER (flagged AND inactive = 1) AS n_hits,
    {share("inactive = 1", "flagged")} AS precision_rate,
    {share("flagged", "inactive = 1")} AS recall_rate,
    avg((flagged::INT = inactive)::INT) AS accuracy
FROM judged GROUP BY model_name, threshold_pct
"""

RANKING_QUALITY_SQL = f"""
WITH {_RISKS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank,
        if(inactive = 1, -score, score) AS against
    FROM risks
)
SELECT model_name, count(*) FILTER (inactive = 1) AS n_positive,
    count(*) FILTER (inactive = 0) AS n_negative,
    (avg(mid_rank) FILTER (inactive = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc,
    avg(greatest(against, 0) + ln(1 + exp(-abs(against)))) AS log_loss
FROM models LEFT JOIN ranked USING (model_name) GROUP BY model_name
"""
