"""Edge-case tests for scalar expressions."""

import csv
import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcast.functions import columns, csv_fields, sqltext
from rowcast.functions.grouping import COUNTRY_GROUPING
from rowcast.reports import create_local_df

hypothesis_settings = settings(max_examples=15, deadline=None, database=None)


def evaluate(spark, expression, values, data_type="double"):
    """Evaluate the expression with ``values`` as column ``x`` and return the results."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = create_local_df(spark, [(1, 2), (1, 0), (None, 2), (3, 2)], "a int, b int")
    ratios = df.select(columns.ratio("a", "b")).collect()
    assert [row[0] for row in ratios] == [0.5, None, None, 1.5]


def test_zero_if_null_preserves_nan(spark):
    filled = evaluate(spark, columns.zero_if_null("x"), [None, 3.0, math.nan])
    assert filled == pytest.approx([0.0, 3.0, math.nan], nan_ok=True)


def test_labels_are_never_null(spark):
    values = [None, -1.0, 0.0, 0.5, 1.0, 3.0]
    assert evaluate(spark, columns.label_at_least("x", 1), values) == [0, 0, 0, 0, 1, 1]
    assert evaluate(spark, columns.label_inactive("x"), values) == [1, 1, 1, 0, 0, 0]


def test_sigmoid_handles_extreme_scores(spark):
    assert evaluate(spark, columns.sigmoid("x"), [-1e300, 0.0, 1e300]) == [
        0.0,
        0.5,
        1.0,
    ]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    days = evaluate(spark, columns.utc_day("x"), timestamps, "timestamp")
    assert days == [date(2024, 3, 1), date(1969, 12, 31)]


def test_country_grouping_uses_exact_match_as_expression_and_sql_function(spark):
    expected = {
        "GB": "GB",
        "UNKNOWN": "UNKNOWN",
        "EL": "EUROPE",
        "EU": "EUROPE",
        "CH": "EUROPE",
    }
    expected |= dict.fromkeys(["GR", "gb", " US", "EUROPE", "", None], "OTHER")
    COUNTRY_GROUPING.register(spark, "market_of")
    for expression in (COUNTRY_GROUPING.apply("x"), "market_of(x)"):
        assert evaluate(spark, expression, expected, "string") == list(
            expected.values()
        )


def test_built_in_country_groups_match_lookup_table(spark, small_dir):
    lookup = dict(spark.read.parquet(f"{small_dir}/country_groups.parquet").collect())
    built_in = {code: code for code in COUNTRY_GROUPING.kept}
    assert lookup == built_in | dict.fromkeys(
        COUNTRY_GROUPING.groups["EUROPE"], "EUROPE"
    )


@hypothesis_settings
@given(
    st.lists(st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1))
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "${env:HOME}", "it's", "a\\n", "--", 5e-324]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(sqltext.literal, values))}").first())
        == values
    )


def test_interval_upper_bounds_are_inclusive(spark):
    expression = sqltext.lookup_by_interval("x", [1.0, 2.0, 5.0], [10, 20, 30, 40])
    assert evaluate(spark, expression, [0.0, 1.0, 1.5, 2.0, 5.0, 6.0]) == [
        10,
        10,
        20,
        20,
        30,
        40,
    ]


_FIELD = st.text("a1 \\\té ") | st.text("a1 ,\\").map(lambda text: f'"{text}"')


@hypothesis_settings
@given(st.lists(st.lists(_FIELD, min_size=2).map(",".join), min_size=10))
def test_field_splitting_matches_csv_reader(spark, lines):
    expected = list(csv.reader(lines))
    assert (
        evaluate(spark, csv_fields.split_csv_fields("x"), lines, "string") == expected
    )
    field_counts = evaluate(spark, csv_fields.count_fields("x"), lines, "string")
    assert field_counts == [len(fields) for fields in expected]


def test_field_splitting_preserves_very_long_fields(spark):
    text = "a, " * 200_000
    assert evaluate(
        spark, csv_fields.split_csv_fields("x"), [f'"{text}",'], "string"
    ) == [[text, ""]]


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "int",
            {"-0": 0, "0000000000007": 7},
            ["", "+1", " 1", "1\n", "2.5", "2147483648", "١"],
        ),
        (
            "bigint",
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1e3", "-"],
        ),
        (
            "double",
            {"1.2e+006": 1.2e6, "-3": -3.0},
            ["NaN", "Infinity", "1.", ".5", "1d", "0x1p3"],
        ),
        ("boolean", {"FALSE": False, "tRuE": True}, ["no", "t", "1", "true "]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2024-02-30", "2024-1-5", "2024-01-05 x"],
        ),
        ("string", {"NA": "NA", " ": " "}, [""]),
    ],
)
def test_field_parsing_is_strict(spark, data_type, valid, invalid):
    parsed = evaluate(
        spark, csv_fields.parse_field("x", data_type), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]
