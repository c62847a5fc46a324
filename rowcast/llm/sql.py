"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

LINE_RUNS_SQL = r"""
WITH numbered AS (
    SELECT doc_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
),
filled AS (
    SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS content
    FROM numbered WHERE content != ''
),
counted AS (
    SELECT *, len(regexp_extract_all(
        regexp_replace(content, '([\x{3040}-\x{9FFF}])', ' \1 ', 'g'), '[\pL\pM\pN]+'
    )) AS n_words
    FROM filled
),
triples AS (
    SELECT doc_id, line_no, list(content) OVER ahead AS contents,
        list(line_no) OVER ahead AS numbers, list(n_words) OVER ahead AS counts
    FROM counted
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
runs AS (
    SELECT doc_id, line_no, contents[:n] AS run, numbers[:n] AS line_nos,
        list_sum(counts[:n]) AS n_words
    FROM triples, range(1, 4) AS sizes(n) WHERE n <= len(contents)
),
later AS (
    SELECT * FROM runs WHERE len(run) = 3 OR n_words >= 8
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, line_no) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(line_nos) AS line_no, true AS goes FROM later)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '')
    END AS text,
    count(line)::INT AS n_lines,
    count(goes)::INT AS n_removed,
    coalesce(list(line_no ORDER BY line_no) FILTER (goes), []) AS removed_lines
FROM documents LEFT JOIN numbered USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1 : i + 4], ' ') FOR i IN range(greatest(len(words) - 3, 1))
    ]) AS shingles
    FROM worded WHERE len(words) > 0
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, a.size, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id
),
counted AS (SELECT doc_id, size, count(*) - 1 AS n_links FROM links GROUP BY ALL)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM reach LEFT JOIN counted USING (doc_id)
GROUP BY ALL
"""
