"""DuckDB reference SQL for the raw export queries."""

from collections.abc import Mapping

from rowcast.plans.shared_sql import is_finite, linear_scores
from rowcast.sources.tables import COLUMN_TYPES

SPLIT_LINES = """
lines AS (
    SELECT *, [
        trim(field, '"') FOR field IN regexp_extract_all(',' || raw_text, ',("[^"]*"|[^,]*)', 1)
    ] AS fields
    FROM export_lines
),
headers AS (
    SELECT feed, file_id, raw_text AS first_line, fields AS header FROM lines WHERE line_no = 1
)
"""

_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?",
    "boolean": "(?i)true|false",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _fits(expr: str, data_type: str) -> str:
    if data_type == "string":
        return "true"
    matches_pattern = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}')"
    return f"({matches_pattern} AND try_cast({expr} AS {data_type}) IS NOT NULL)"


def typed_rows_sql(lines_table: str, schema: Mapping[str, str]) -> str:
    """Build a query that selects the valid rows of ``lines_table``, cast to ``schema``.

    The table must have a ``fields`` list and a ``header`` list with the matching column names.
    """
    field_exprs = {
        name: f"nullif(fields[list_position(header, '{name}')], '')" for name in schema
    }
    casts = [
        f"try_cast({field_exprs[name]} AS {data_type}) AS {name}"
        for name, data_type in schema.items()
    ]
    type_checks = [
        f"({expr} IS NULL OR {_fits(expr, schema[name])})"
        for name, expr in field_exprs.items()
    ]
    return f"""SELECT file_id, line_no, {", ".join(casts)} FROM {lines_table}
    WHERE line_no > 1 AND len(fields) = len(header) AND {" AND ".join(type_checks)}"""


_HOUSE_COLUMNS = sorted(COLUMN_TYPES["house_sales"])

HOUSE_LOAD_SQL = f"""
WITH {SPLIT_LINES},
accepted AS (
    SELECT * FROM lines JOIN headers USING (feed, file_id)
    WHERE feed = 'houses'
        AND list_sort([name FOR name IN header IF name IN {_HOUSE_COLUMNS}]) = {_HOUSE_COLUMNS}
)
{typed_rows_sql("accepted", COLUMN_TYPES["house_sales"])}
"""

_NUMERIC_FEATURES = [
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_above_percentage",
    "floors",
    "waterfront",
]
_CATEGORICAL_FEATURES = ["condition_rating", "grade", "zipcode"]
_VALUATION_FIELDS = {
    name: (f"nullif(fields[list_position(header, '{name}')], '')", data_type)
    for name, data_type in sorted(COLUMN_TYPES["house_sales"].items())
    if name in ("sale_id", "sqft_above", *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)
}
_SAFE_CASTS = ", ".join(
    f"CASE WHEN {_fits(expr, data_type)} THEN try_cast({expr} AS {data_type}) END AS {name}"
    for name, (expr, data_type) in _VALUATION_FIELDS.items()
)
_N_INVALID = " + ".join(
    f"({expr} IS NOT NULL AND NOT {_fits(expr, data_type)})::INT"
    for expr, data_type in _VALUATION_FIELDS.values()
)

HOUSE_VALUATION_SQL = f"""
WITH {SPLIT_LINES},
typed AS (
    SELECT file_id, line_no, {_SAFE_CASTS}, {_N_INVALID} AS n_invalid
    FROM lines JOIN headers USING (feed, file_id)
    WHERE feed = 'houses' AND line_no > 1 AND len(fields) = len(header)
        AND list_sort([name FOR name IN header IF name IN {list(_VALUATION_FIELDS)}]) = {list(_VALUATION_FIELDS)}
),
sales AS (SELECT *, sqft_above / nullif(sqft_living, 0) AS sqft_above_percentage FROM typed),
{linear_scores("sales", "price", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)}
SELECT file_id, line_no, model_name, sale_id, n_invalid,
    CASE WHEN {is_finite(*_NUMERIC_FEATURES)} THEN score END AS prediction
FROM scored
"""

SUBSCRIBER_LOAD_SQL = f"""
WITH {SPLIT_LINES},
accepted AS (
    SELECT * FROM lines JOIN headers USING (feed, file_id)
    WHERE feed = 'views' AND header = {list(COLUMN_TYPES["chapter_views"])}
)
{typed_rows_sql("accepted", COLUMN_TYPES["chapter_views"])}
"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN bool_and({_fits('text', data_type)}) FILTER (text != '') THEN '{data_type}'"
    for data_type in _TYPE_PATTERNS
)

INFERRED_SCHEMAS_SQL = f"""
WITH {SPLIT_LINES},
names AS (
    SELECT file_id, len(header) AS width, generate_subscripts(header, 1)::INT AS column_no,
        unnest(header) AS name
    FROM headers WHERE first_line != ''
),
cells AS (
    SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS text
    FROM lines WHERE line_no > 1 AND raw_text != ''
)
SELECT file_id, column_no, nullif(name, '') AS column_name,
    CASE {_TYPE_INFERENCE_CASES} ELSE 'string' END AS data_type,
    count(*) FILTER (text != '') AS n_values, count(*) FILTER (text = '') AS n_nulls
FROM names LEFT JOIN cells USING (file_id, width, column_no) GROUP BY file_id, column_no, name
"""

FILE_AUDIT_SQL = f"""
WITH {SPLIT_LINES},
usual AS (
    SELECT feed, header AS usual FROM headers GROUP BY feed, first_line, header
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, first_line) = 1
),
traced AS (
    SELECT *, line_no > 1 AND raw_text != '' AS has_text,
        min(file_id) FILTER (line_no > 1) OVER (PARTITION BY feed, raw_text) AS first_file
    FROM lines
)
SELECT feed, file_id,
    CASE WHEN header = usual THEN 'ok' WHEN list_sort(header) = list_sort(usual) THEN 'reordered'
        ELSE 'different' END AS header_status,
    count(*) FILTER (line_no > 1) AS n_lines,
    count(*) FILTER (line_no > 1 AND raw_text = '') AS n_empty,
    count(*) FILTER (has_text AND len(fields) IS DISTINCT FROM len(header)) AS n_ragged,
    count(*) FILTER (has_text AND first_file < file_id) AS n_resent
FROM traced LEFT JOIN headers USING (feed, file_id) LEFT JOIN usual USING (feed) GROUP BY ALL
"""
