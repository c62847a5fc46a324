"""Tests that each job recovers a known relationship in synthetic data and excludes invalid rows."""

import math

import pytest

from rowcast.plans.gym.repetitions import fit_repetitions
from rowcast.plans.houses.pricing import fit_prices
from rowcast.plans.subscribers.inactivity import fit_inactivity
from rowcast.plans.subscribers.usage import fit_usage
from rowcast.plans.trials.conversion import fit_conversion
from rowcast.reports import JobResult, create_local_df
from rowcast.sources.tables import COLUMN_TYPES, table_schema


def make_table(spark, table: str, rows: list[dict], invalid_overrides: list[dict]):
    """Build a DataFrame of the rows plus a modified first row per override. Omitted columns are null."""
    id_column, *data_columns = COLUMN_TYPES[table]
    records = [*rows, *(rows[0] | override for override in invalid_overrides)]
    rows_with_ids = [
        (row_id, *map(record.get, data_columns))
        for row_id, record in enumerate(records)
    ]
    return create_local_df(spark, rows_with_ids, table_schema(table)).repartition(
        3, id_column
    )


def get_holdout_metrics(job: JobResult):
    return job.report("metrics").filter("split_name = 'holdout'").first()


def test_repetitions(spark):
    rows = [
        {"gender": gender, "age": age, "height": height, "weight": 80.0}
        | {"no_of_reps": 10 - age + height // 2 + gender_effect}
        for gender, gender_effect in [
            ("M", 6),
            ("M", 6),
            ("", 3),
            ("", 3),
            ("F ", 0),
            (None, 0),
        ]
        for age in (20, 30, 45)
        for height in (160, 182)
    ]
    invalid_overrides = [
        {"no_of_reps": None},
        {"weight": math.nan},
        {"height": math.inf},
    ]
    job = fit_repetitions(make_table(spark, "gym_competitors", rows, invalid_overrides))
    expected = {
        "intercept": 10,
        "age": -1,
        "height": 0.5,
        "weight": 0,
        "gender=M": 6,
        "gender=": 3,
    }
    assert dict(job.reports["coefficients"].rows) == pytest.approx(expected)
    assert (
        str(job.reports["left_out"])
        == "reason      n_rows\nno_label    1\nno_feature  2"
    )


def test_prices(spark):
    defaults = {
        "bedrooms": 3,
        "bathrooms": 1.5,
        "floors": 1.0,
        "waterfront": 0,
        "sqft_above": 700,
    }
    rows = [
        defaults
        | {"sqft_living": area, "zipcode": zipcode, "price": 150.0 * area + premium}
        for zipcode, premium in [(10, 90_000), (2, 20_000), (-1, 0)]
        for area in range(800, 3000, 25)
    ]
    invalid_overrides = [{"price": math.nan}, {"floors": None}, {"sqft_living": 0}]
    job = fit_prices(make_table(spark, "house_sales", rows, invalid_overrides))
    assert dict(job.reports["coefficients"].rows)["sqft_living"] == pytest.approx(
        150, rel=1e-4
    )
    assert get_holdout_metrics(job).rmse < 1
    expected_exclusions = {
        "no_label": 1,
        "no_feature": 1,
        "zero_divisor": 1,
        "no_id": 0,
    }
    assert dict(job.reports["left_out"].rows) == expected_exclusions


@pytest.fixture
def snapshots(spark):
    """Return subscriber snapshots where views double month over month and null means zero views."""
    rows = [
        {"is_cancelled": False, "age": age, "country": country}
        | {"last_month_views": views, "next_month_views": views and 2 * views}
        for country in ("GB", "gb", "", None)
        for age in range(20)
        for views in (None, 0, 8, 9, 12)
    ]
    invalid_overrides = [{"is_cancelled": True}, {"is_cancelled": None}, {"age": None}]
    return make_table(spark, "chapter_views", rows, invalid_overrides)


def test_usage(snapshots):
    job = fit_usage(snapshots)
    assert dict(job.reports["coefficients"].rows)["last_month_views"] == pytest.approx(
        2, rel=0.01
    )
    assert get_holdout_metrics(job).r2 > 0.999
    assert dict(job.reports["left_out"].rows) == {
        "not_active": 2,
        "no_feature": 1,
        "no_id": 0,
    }


def test_inactivity(snapshots):
    job = fit_inactivity(snapshots)
    assert get_holdout_metrics(job)[2:] == (1, 1, 1)
    assert job.reports["holdout_rates"].rows == [(0, 1, 0), (1, 1, 0)]


def test_conversion(spark):
    rows = [
        {
            "country": country,
            "rebill_period": 1 + minutes % 2,
            "chapter_access_count": minutes % 3,
        }
        | {
            "seconds_watched": 60 * minutes,
            "payments_made": 2 if converts and minutes > 9 else -1,
        }
        for country, converts in {
            "GB": True,
            "EL": True,
            "US": False,
            "GR": False,
            None: False,
        }.items()
        for minutes in [*range(20)] * 5
    ]
    job = fit_conversion(
        make_table(spark, "free_trials", rows, [{"seconds_watched": None}])
    )
    accuracy = {name: score for name, _, score in job.reports["holdout_accuracy"].rows}
    assert accuracy["tree"] == 1
    assert accuracy["forest"] > 0.9
    (conversion_rule,) = (
        job.report("rules").filter("model_name = 'tree' AND probability > 0").collect()
    )
    conditions = {"country_group IN ('EUROPE', 'GB')", "seconds_watched > 540"}
    assert set(conversion_rule.rule_text.split(" AND ")) == conditions
    assert job.reports["left_out"].rows == [("no_feature", 1), ("no_id", 0)]
