"""DuckDB equivalents of the input audits that can be expressed in SQL."""

from rowcast.functions.grouping import COUNTRY_GROUPING
from rowcast.plans.shared_sql import is_finite, union_all
from rowcast.sources.tables import COLUMN_TYPES

SCHEMA_REPORT_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
        '{data_type}' AS data_type, count(*) AS n_rows, count(*) - count({column}) AS n_nulls,
        count(*) FILTER (NOT {is_finite(column) if data_type == "double" else "true"}) AS n_not_finite
    FROM {table}"""
    for table in ("gym_competitors", "house_sales", "chapter_views", "free_trials")
    for position, (column, data_type) in enumerate(COLUMN_TYPES[table].items(), start=1)
)


def _any_non_finite(*columns: str) -> str:
    return f"({is_finite(*columns)}) IS NOT TRUE"


INPUT_VALIDATION_SQL = f"""
SELECT table_name, reason, count(*) AS n_rows FROM (
    SELECT 'gym_competitors' AS table_name, CASE WHEN {_any_non_finite("no_of_reps")} THEN 'no_label'
        WHEN {_any_non_finite("age", "height", "weight")} THEN 'no_feature' ELSE 'ok' END AS reason
    FROM gym_competitors
    UNION ALL
    SELECT 'house_sales', CASE WHEN {_any_non_finite("price")} THEN 'no_label'
        WHEN {_any_non_finite("bedrooms", "bathrooms", "sqft_living", "sqft_above", "floors", "waterfront")}
            THEN 'no_feature'
        WHEN sqft_living = 0 THEN 'zero_divisor' ELSE 'ok' END
    FROM house_sales
    UNION ALL
    SELECT 'chapter_views', CASE WHEN is_cancelled IS NOT FALSE THEN 'not_active'
        WHEN age IS NULL THEN 'no_feature' ELSE 'ok' END
    FROM chapter_views
    UNION ALL
    SELECT 'free_trials',
        if({_any_non_finite("rebill_period", "chapter_access_count", "seconds_watched")}, 'no_feature', 'ok')
    FROM free_trials
) GROUP BY ALL
"""

COUNTRY_GROUPING_SQL = f"""
SELECT table_name,
    CASE WHEN country IN {list(COUNTRY_GROUPING.kept)} THEN country
        WHEN country IN {list(COUNTRY_GROUPING.groups["EUROPE"])} THEN 'EUROPE'
        ELSE 'OTHER' END AS country_group,
    count(*) AS n_rows, count(DISTINCT country) AS n_spellings
FROM (
    SELECT 'free_trials' AS table_name, country FROM free_trials
    UNION ALL SELECT 'chapter_views', country FROM chapter_views
) GROUP BY ALL
"""
