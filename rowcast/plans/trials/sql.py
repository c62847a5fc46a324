"""DuckDB equivalents of the free-trial queries that can be expressed in SQL."""

from rowcast.plans.shared_sql import category_codes

_TRIALS = """
trials AS (
    SELECT free_trials.*, coalesce(country_group, 'OTHER') AS country_group,
        if(payments_made >= 1, 1, 0) AS label
    FROM free_trials LEFT JOIN country_groups USING (country)
)"""

# Traverses every saved tree for each trial with no missing features. Requires WITH RECURSIVE.
SCORED_TRIALS = f"""{_TRIALS},
used AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, 1 AS root FROM trials
    WHERE rebill_period IS NOT NULL AND chapter_access_count IS NOT NULL
        AND seconds_watched IS NOT NULL
),
walk AS (
    SELECT row_no, model_name, tree_no, node_no FROM used JOIN tree_nodes ON node_no = root
    UNION ALL
    SELECT row_no, model_name, tree_no, 2 * node_no + 1 - CASE feature
        WHEN 'country_group' THEN list_contains(left_groups, country_group)
        WHEN 'rebill_period' THEN rebill_period <= threshold
        WHEN 'chapter_access_count' THEN chapter_access_count <= threshold
        ELSE seconds_watched <= threshold END::INT
    FROM walk JOIN used USING (row_no) JOIN tree_nodes USING (model_name, tree_no, node_no)
    WHERE feature != 'leaf'
),
reached AS (
    SELECT * FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE feature = 'leaf'
),
means AS (SELECT row_no, model_name, avg(node_share) AS probability FROM reached GROUP BY ALL),
scored AS (SELECT *, (probability > 0.5)::INT AS prediction FROM means JOIN used USING (row_no))"""

LABELLED_EXAMPLES_SQL = f"""
WITH {_TRIALS}
SELECT trial_id, country_group, rebill_period, chapter_access_count, seconds_watched, label
FROM trials
"""

COUNTRY_CODE_LOOKUP_SQL = f"""
WITH {_TRIALS}
SELECT code, category AS country_group, n_rows FROM ({category_codes("trials", ["country_group"])})
"""

CONVERSION_BY_SEGMENT_SQL = f"""
WITH {_TRIALS}
SELECT country_group, coalesce(rebill_period::VARCHAR, 'missing') AS billing_period,
    count(*) AS n_rows, sum(label)::BIGINT AS n_converted, avg(label) AS conversion_rate,
    sum(coalesce(seconds_watched, 0))::BIGINT AS total_seconds
FROM trials GROUP BY ALL
"""

BEST_CUTOFFS_SQL = f"""
WITH {_TRIALS},
stacked AS (
    UNPIVOT trials ON rebill_period, chapter_access_count, seconds_watched
    INTO NAME feature VALUE cutoff
),
sides AS (
    SELECT DISTINCT country_group, feature, cutoff,
        count(*) OVER up_to AS n_left, avg(label) OVER up_to AS p_left,
        count(*) OVER above AS n_right, avg(label) OVER above AS p_right,
        avg(label) OVER (PARTITION BY country_group, feature) AS p
    FROM stacked
    WINDOW up_to AS (PARTITION BY country_group, feature ORDER BY cutoff),
        above AS (
            PARTITION BY country_group, feature ORDER BY cutoff::BIGINT
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        )
),
best AS (
    SELECT country_group, feature, cutoff, 2 * p * (1 - p)
        - 2 * (n_left * p_left * (1 - p_left) + n_right * p_right * (1 - p_right))
        / (n_left + n_right) AS gain, n_left, n_right
    FROM sides WHERE n_right > 0
    QUALIFY gain >= max(gain) OVER (PARTITION BY country_group, feature) - 1e-12
)
SELECT * FROM best QUALIFY cutoff = min(cutoff) OVER (PARTITION BY country_group, feature)
"""

CONVERSION_SCORES_SQL = f"""
WITH RECURSIVE {SCORED_TRIALS} SELECT trial_id, model_name, probability, prediction FROM scored
"""

# Segment counts for the saved trees, excluding the rule text.
SEGMENT_COUNTS_SQL = f"""
WITH RECURSIVE {SCORED_TRIALS}
SELECT n.model_name, n.tree_no, n.node_no, (n.node_share > 0.5)::INT AS prediction,
    count(label) AS n_rows, count(*) FILTER (label = 1) AS n_converted
FROM tree_nodes n LEFT JOIN reached USING (node_id) LEFT JOIN used USING (row_no)
WHERE n.feature = 'leaf' GROUP BY ALL
"""

MODEL_COMPARISON_SQL = f"""
WITH RECURSIVE {SCORED_TRIALS},
judged AS (SELECT row_no, model_name, prediction = label AS is_right FROM scored),
pairs AS (
    SELECT DISTINCT a.model_name AS model_a, b.model_name AS model_b
    FROM tree_nodes a JOIN tree_nodes b ON a.model_name < b.model_name
)
SELECT model_a, model_b, count(a.row_no) AS n_rows,
    avg(a.is_right::INT) AS accuracy_a, avg(b.is_right::INT) AS accuracy_b,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b
FROM pairs LEFT JOIN judged a ON a.model_name = model_a
LEFT JOIN judged b ON b.model_name = model_b AND b.row_no = a.row_no
GROUP BY model_a, model_b
"""
