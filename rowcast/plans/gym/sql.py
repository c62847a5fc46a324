"""DuckDB reference SQL for the contest queries that can be expressed in SQL."""

from rowcast.plans.shared_sql import category_codes, is_finite

FEATURE_VECTORS_SQL = f"""
WITH used AS (
    SELECT * FROM gym_competitors WHERE {is_finite("age", "height", "weight", "no_of_reps")}
),
codes AS ({category_codes("used", ["gender"])}),
coded AS (
    SELECT used.*, code, (SELECT count(*) FROM codes) AS k
    FROM used LEFT JOIN codes ON gender = category
)
SELECT competitor_id, no_of_reps AS label, code AS gender_code,
    [age, height, weight] || [(i IS NOT DISTINCT FROM code)::DOUBLE FOR i IN range(k - 1)] features
FROM coded
"""
