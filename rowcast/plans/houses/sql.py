"""DuckDB equivalents of the house queries that can be expressed in SQL."""

from collections.abc import Sequence

from rowcast.plans.shared_sql import (
    bucket,
    category_codes,
    is_finite,
    finite_or,
    linear_scores,
    pearson,
    r2,
    union_all,
)
from rowcast.sources.tables import COLUMN_TYPES

_NUMERIC_COLUMNS = [
    column for column in COLUMN_TYPES["house_sales"] if column != "sale_date"
]
_MEASURE_COLUMNS = [column for column in _NUMERIC_COLUMNS if not column.endswith("_id")]
_PAIRWISE_COLUMNS = [
    "price",
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "floors",
    "sqft_above",
    "lon",
]
SCREENED_COLUMNS = [
    *_PAIRWISE_COLUMNS,
    "sqft_lot",
    "yr_built",
    "sqft_living15",
    "sqft_lot15",
]
_NUMERIC_FEATURES = [
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_above_percentage",
    "floors",
    "waterfront",
]
_CATEGORICAL_FEATURES = ["condition_rating", "grade", "zipcode"]

_SALES = f"""
sales AS (SELECT *, sqft_above / nullif(sqft_living, 0) AS sqft_above_percentage FROM house_sales),
used AS (SELECT * FROM sales WHERE {is_finite("price", *_NUMERIC_FEATURES)})"""
_SCORED = f"{_SALES}, {linear_scores('used', 'price', _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)}"
_SPLIT_NAME = f"if({bucket('sale_id', 42)} < 8000, 'train', 'holdout')"


def _unpivot_sql(columns: Sequence[str], fill_value: str) -> str:
    """Build a query that unpivots ``columns`` into one row per sale and column."""
    selects = (
        f"SELECT row_no, zipcode, '{column}' AS name, {finite_or(column, fill_value)} AS x, "
        f"{finite_or('price', fill_value)} AS price FROM numbered"
        for column in columns
    )
    numbered_sql = "SELECT *, row_number() OVER () AS row_no FROM house_sales"
    return f"WITH numbered AS MATERIALIZED ({numbered_sql}) {union_all(selects)}"


RATIO_EXAMPLES_SQL = f"""
WITH {_SALES}
SELECT sale_id, price AS label, bedrooms, bathrooms, sqft_living, sqft_above_percentage, floors,
    condition_rating, grade, zipcode, waterfront
FROM sales
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT sale_id, {bucket("sale_id", 42)} AS bucket, {_SPLIT_NAME} AS split_name FROM house_sales
"""

CATEGORY_DICTIONARIES_SQL = f"""
SELECT column_name, category, code, n_rows, code = n_codes - 1 AS is_baseline
FROM ({category_codes("house_sales", _CATEGORICAL_FEATURES)})
"""

FROZEN_FEATURE_VECTORS_SQL = f"""
WITH {_SALES},
train AS (SELECT * FROM used WHERE {_SPLIT_NAME} = 'train'),
indicators AS (
    SELECT coalesce(list(column_name || '=' || category ORDER BY column_name, code), []) AS names
    FROM ({category_codes("train", _CATEGORICAL_FEATURES)}) WHERE code < n_codes - 1
),
named AS (
    SELECT *, (SELECT names FROM indicators) AS names,
        ['condition_rating=' || condition_rating, 'grade=' || grade, 'zipcode=' || zipcode] AS own
    FROM used
),
dense AS (
    SELECT sale_id, [bedrooms, bathrooms, sqft_living, sqft_above_percentage, floors]
        || [list_contains(own, name)::DOUBLE FOR name IN names] || [waterfront::DOUBLE] AS vector
    FROM named
)
SELECT sale_id, {_SPLIT_NAME} AS split_name, len(vector)::INT AS n_slots,
    [i::INT FOR i IN range(len(vector)) IF vector[i + 1] != 0] AS slots,
    [x FOR x IN vector IF x != 0] AS entries
FROM dense
"""

FEATURE_SCREENING_SQL = f"""
WITH present AS ({_unpivot_sql(_NUMERIC_COLUMNS, "NULL")}),
screened AS ({_unpivot_sql(SCREENED_COLUMNS, "0")}),
paired AS MATERIALIZED ({_unpivot_sql(_PAIRWISE_COLUMNS, "0")})
SELECT 'summary' AS report, name AS column_name,
    unnest(['count', 'mean', 'stddev', 'min', 'max']) AS item,
    unnest([count(x), avg(x), stddev_samp(x), min(x), max(x)]) AS figure,
    NULL::VARCHAR AS text_figure
FROM present GROUP BY name
UNION ALL
SELECT 'summary', 'sale_date', unnest(['count', 'mean', 'stddev', 'min', 'max']),
    unnest([count(sale_date)]), unnest([NULL, NULL, NULL, min(sale_date), max(sale_date)])
FROM house_sales
UNION ALL
SELECT 'price', name, 'price', {pearson("x", "price")}, NULL FROM screened GROUP BY name
UNION ALL
SELECT 'pair', a.name, b.name, {pearson("a.x", "b.x")}, NULL
FROM paired a JOIN paired b USING (row_no) GROUP BY a.name, b.name
"""

PAIRWISE_CORRELATIONS_SQL = f"""
WITH present AS MATERIALIZED ({_unpivot_sql(_MEASURE_COLUMNS, "NULL")})
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
    {pearson("a.x", "b.x")} AS r
FROM present a JOIN present b USING (row_no) GROUP BY a.name, b.name
"""

CORRELATIONS_BY_ZIPCODE_SQL = f"""
SELECT zipcode, name AS column_name, count(*) AS n_rows, {pearson("x", "price")} AS r
FROM ({_unpivot_sql(SCREENED_COLUMNS, "0")}) WHERE zipcode IS NOT NULL AND name != 'price' GROUP BY zipcode, name
"""

INDICATOR_CORRELATIONS_SQL = f"""
WITH stacked AS (
    SELECT price, unnest({_CATEGORICAL_FEATURES}) AS column_name, unnest([{", ".join(_CATEGORICAL_FEATURES)}]) AS own
    FROM house_sales WHERE {is_finite("price")}
),
flagged AS (
    SELECT *, (own IS NOT DISTINCT FROM category)::INT AS flag
    FROM stacked
    JOIN (SELECT DISTINCT column_name, own AS category FROM stacked) USING (column_name)
)
SELECT column_name, category, count(*) FILTER (flag = 1) AS n_rows,
    avg(price) FILTER (flag = 1) AS mean_price, {pearson("flag", "price")} AS r
FROM flagged WHERE category IS NOT NULL GROUP BY column_name, category
"""

PRICE_SCORES_SQL = f"""
WITH {_SALES}, {linear_scores("sales", "price", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)}
SELECT sale_id, model_name, CASE WHEN {is_finite(*_NUMERIC_FEATURES)} THEN score END AS prediction FROM scored
"""

LARGEST_ERRORS_SQL = f"""
WITH {_SCORED}
SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY abs(price - score) DESC, sale_id)::INT
        AS error_rank,
    sale_id, price, score AS prediction, price - score AS residual
FROM (SELECT DISTINCT model_name, sale_id, price, score FROM scored)
QUALIFY error_rank <= 50
"""

ERRORS_BY_ZIPCODE_SQL = f"""
WITH {_SCORED}
SELECT model_name, zipcode, count(*) AS n_rows, avg(score - price) AS bias,
    sqrt(avg((score - price) ^ 2)) AS rmse, {r2("score", "price")} AS r2,
    EXISTS (
        FROM linear_terms t WHERE t.model_name = scored.model_name AND t.feature = 'zipcode'
            AND t.category = scored.zipcode::VARCHAR
    ) AS is_known
FROM scored WHERE zipcode IS NOT NULL GROUP BY model_name, zipcode
"""
