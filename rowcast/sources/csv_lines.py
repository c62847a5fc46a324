"""Parsing, schema inference and auditing for CSV files delivered as a table of raw lines.

The input has ``file_id``, ``line_no`` (the header is line 1), ``feed`` and ``raw_text``. Lines are
processed in their existing partitions and a file is never shuffled into a single task, so one large
file is no slower than many small ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcast.functions import csv_fields
from rowcast.functions.sqltext import array_of, literal, quoted
from rowcast.operators.lookup import join_lookup
from rowcast.session import checkpoint
from rowcast.sources.sinks import OK

NO_HEADER, BAD_HEADER = "no_header", "bad_header"
WRONG_FIELD_COUNT = "wrong_field_count"

_FILE_KEY = ["feed", "file_id"]
_FIELDS = csv_fields.split_csv_fields("raw_text")


def parse_by_position(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse lines after the header into typed columns by field position. Supports streaming.

    ``columns`` maps names to types. The result has ``file_id``, ``line_no``, those columns and a
    ``reason``; rejected lines keep their ``raw_text``. Empty lines are skipped.
    """
    data_lines = lines.filter("line_no != 1 AND raw_text != ''")
    positions = [str(position) for position in range(len(columns))]
    return _parse_fields(
        data_lines, columns, positions, width=str(len(columns)), file_reason=literal(OK)
    )


def parse_by_header(
    lines: DataFrame, columns: Mapping[str, str], exact: bool, lenient: bool = False
) -> DataFrame:
    """Parse like ``parse_by_position``, but resolve column positions from each file's header.

    A header must contain every column exactly once. With ``exact``, extra or reordered columns are
    not allowed. If a file is rejected, so are all its lines, including the header. With
    ``lenient``, a value that fails to parse becomes null without rejecting the line, and its column
    is listed in ``misfits``. Lenient mode accounts for every line, so empty lines are rejected
    rather than skipped.
    """
    is_record = "line_no > 1" if lenient else "line_no > 1 AND raw_text != ''"
    lines_with_layout = join_lookup(
        lines, _find_nonstandard_layouts(lines, list(columns), exact), ["file_id"]
    ).filter(f"if(line_no = 1, header_reason = '{BAD_HEADER}', {is_record})")
    positions = [
        str(index) if exact else f"coalesce(positions[{index}], {index})"
        for index in range(len(columns))
    ]
    width = f"coalesce(width, {len(columns)})"
    file_reason = f"coalesce(header_reason, '{OK}')"
    return _parse_fields(
        lines_with_layout, columns, positions, width, file_reason, lenient
    )


def _find_nonstandard_layouts(
    lines: DataFrame, columns: Sequence[str], exact: bool
) -> DataFrame:
    """Return ``header_reason``, ``width`` and ``positions`` for files without the expected header.

    Files with the expected layout are omitted, so their number never forces a shuffle of the lines.
    """
    expected_header = array_of(map(literal, columns))
    has_each_column_once = f"forall({expected_header}, name -> size(filter(header, field -> field = name)) = 1)"
    is_valid = "false" if exact else has_each_column_once
    return (
        lines.selectExpr("file_id", "if(line_no = 1, raw_text, NULL) AS first_line")
        .groupBy("file_id")
        .agg(F.max("first_line").alias("raw_text"))
        .selectExpr("file_id", f"{_FIELDS} AS header")
        .filter(f"header IS DISTINCT FROM {expected_header}")
        .selectExpr(
            "file_id",
            f"if(header IS NULL, '{NO_HEADER}', if({is_valid}, '{OK}', '{BAD_HEADER}')) header_reason",
            "size(header) AS width",
            f"transform({expected_header}, name -> int(array_position(header, name)) - 1) AS positions",
        )
    )


def refused_files(rejected_lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``reason`` and ``n_lines`` for files with a missing or invalid header."""
    return (
        rejected_lines.filter(F.col("reason").isin(NO_HEADER, BAD_HEADER))
        .groupBy("file_id", "reason")
        .agg(F.count("*").alias("n_lines"))
    )


def _parse_fields(
    lines: DataFrame,
    columns: Mapping[str, str],
    positions: Sequence[str],
    width: str,
    file_reason: str,
    lenient: bool = False,
) -> DataFrame:
    raw_exprs = {
        name: f"get(fields, {pos})"
        for name, pos in zip(columns, positions, strict=True)
    }
    parsed_exprs = [
        f"{csv_fields.parse_field(raw_exprs[name], data_type)} AS {quoted(name)}"
        for name, data_type in columns.items()
    ]
    is_invalid = {
        name: f"{quoted(name)} IS NULL AND {expr} != ''"
        for name, expr in raw_exprs.items()
    }
    if lenient:
        invalid_cols = array_of(
            f"if({cond}, {literal(name)}, NULL)" for name, cond in is_invalid.items()
        )
        invalid_value_cases = ""
        diagnostic_exprs = [f"array_compact({invalid_cols}) AS misfits"]
    else:
        cases = (
            f"WHEN {cond} THEN {literal(f'bad_{name}')}"
            for name, cond in is_invalid.items()
        )
        invalid_value_cases = " ".join(cases)
        diagnostic_exprs = []
    reason = (
        f"CASE WHEN file_reason != '{OK}' THEN file_reason "
        f"WHEN size(fields) != {width} THEN '{WRONG_FIELD_COUNT}' {invalid_value_cases} ELSE '{OK}' END"
    )
    return (
        lines.selectExpr("*", f"{_FIELDS} AS fields", f"{file_reason} AS file_reason")
        .selectExpr("*", *parsed_exprs)
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr(
            "file_id",
            "line_no",
            *map(quoted, columns),
            *diagnostic_exprs,
            "reason",
            f"if(reason = '{OK}', NULL, raw_text) AS raw_text",
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column names and types from all lines matching its header's field count.

    A single scan aggregates fields by file, field count and position. Header names are attached to
    those aggregates, which avoids a join on the lines.
    """
    group_keys = ["file_id", "width", "position"]
    return (
        lines.filter("line_no >= 1 AND raw_text != ''")
        .selectExpr("file_id", "line_no = 1 AS is_header", f"{_FIELDS} AS fields")
        .selectExpr("*", "size(fields) AS width")
        .selectExpr("*", "posexplode_outer(fields) AS (position, text)")
        .selectExpr(
            *group_keys,
            "if(is_header, text, '') AS name",
            "is_header",
            f"if(is_header, NULL, {csv_fields.compatible_type_mask('text')}) AS bits",
        )
        .groupBy(*group_keys, "is_header", "name")
        .agg(
            F.bit_and("bits").alias("bits"),
            F.count("bits").alias("n_values"),
            F.count("*").alias("n_cells"),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("bool_or(is_header) AS is_named"),
            F.expr("nullif(max(name), '') AS column_name"),
            F.expr(f"{csv_fields.narrowest_type('bit_and(bits)')} AS data_type"),
            F.expr("sum(n_values) AS n_values"),
            F.expr("sum(if(is_header, 0, n_cells - n_values)) AS n_nulls"),
        )
        .filter("is_named")
        .withColumn("column_no", F.col("position") + 1)
        .select(
            "file_id", "column_no", "column_name", "data_type", "n_values", "n_nulls"
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Check each file against its feed's most common header; count empty, ragged and resent lines."""
    file_stats = checkpoint(_count_lines(lines))
    most_common_headers = (
        file_stats.filter("raw_text IS NOT NULL")
        .groupBy("feed", "raw_text")
        .count()
        .groupBy("feed")
        .agg(F.expr("min_by(raw_text, struct(-count, raw_text)) AS raw_text"))
        .selectExpr("feed", f"{_FIELDS} AS usual")
    )
    return (
        join_lookup(
            file_stats.selectExpr("*", f"{_FIELDS} AS header"),
            most_common_headers,
            ["feed"],
        )
        .join(_count_first_seen_lines(lines), _FILE_KEY, "left")
        .selectExpr(
            *_FILE_KEY,
            "CASE WHEN header = usual THEN 'ok' "
            "WHEN sort_array(header) = sort_array(usual) THEN 'reordered' "
            "ELSE 'different' END AS header_status",
            "n_lines",
            "n_empty",
            "n_ragged",
            "n_lines - n_empty - coalesce(n_first, 0) AS n_resent",
        )
    )


def _count_lines(lines: DataFrame) -> DataFrame:
    """Return each file's header (``raw_text``), ``n_lines``, ``n_empty`` and ``n_ragged``.

    Lines are pre-aggregated, so each file's window partition has only one row per field count.
    """
    # Width is the field count: 0 for an empty line and null for the header.
    width = f"if(line_no > 1, if(raw_text = '', 0, {csv_fields.count_fields('raw_text')}), NULL)"
    is_ragged = f"width > 0 AND NOT width <=> {csv_fields.count_fields('raw_text')}"
    return (
        lines.selectExpr(
            *_FILE_KEY, f"{width} AS width", "if(line_no = 1, raw_text, NULL) AS header"
        )
        .groupBy(*_FILE_KEY, "width", "header")
        .count()
        .withColumn("raw_text", F.max("header").over(Window.partitionBy(*_FILE_KEY)))
        .groupBy(*_FILE_KEY, "raw_text")
        .agg(
            F.expr("sum(if(width >= 0, count, 0)) AS n_lines"),
            F.expr("sum(if(width = 0, count, 0)) AS n_empty"),
            F.expr(f"sum(if({is_ragged}, count, 0)) AS n_ragged"),
        )
    )


def _count_first_seen_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines whose text does not appear in an earlier file of the same feed.

    Counting these instead of resent lines avoids a join on the text, so heavily duplicated lines
    are partially aggregated before each shuffle.
    """
    return (
        lines.filter("line_no > 1 AND raw_text != ''")
        .groupBy("feed", "raw_text", "file_id")
        .count()
        .groupBy("feed", "raw_text")
        .agg(
            F.min("file_id").alias("file_id"),
            F.min_by("count", "file_id").alias("count"),
        )
        .groupBy("feed", "file_id")
        .agg(F.sum("count").alias("n_first"))
    )
