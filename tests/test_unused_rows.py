"""Rows excluded from a computation do not affect its result, regardless of value or position."""

from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowcast.operators.correlation import correlation_array
from rowcast.plans.gym.repetitions import gym_ols_coefficients
from rowcast.plans.houses.pricing import house_holdout_metrics, house_price_regression
from rowcast.plans.subscribers.inactivity import subscriber_inactivity_classifier
from rowcast.plans.subscribers.usage import (
    subscriber_usage_forecast,
    usage_monthly_backtest,
)
from rowcast.sources.tables import read_table
from tests.brute_force import hash_buckets
from tests.compare import assert_same_rows

N_LEADING = 201
OUTLIER_VALUE = 2**31 - 1

NEW_IDS = pd.Series(range(-2000, 0))
HOLDOUT_IDS = NEW_IDS[hash_buckets(NEW_IDS, 42) >= 8000].tolist()[:N_LEADING]
CANCELLED_OVERRIDES = {"is_cancelled": True, "last_month_views": OUTLIER_VALUE}
FUTURE_DATE_OVERRIDES = {
    "observation_date": date(2031, 1, 1),
    "last_month_views": OUTLIER_VALUE,
}


def write_with_leading_rows(
    data_dir: str, table: str, overrides: dict, output_dir: Path
) -> str:
    """Write the table to `output_dir`, prepending copies of its first rows with `overrides` applied."""
    source_table = pq.read_table(f"{data_dir}/{table}.parquet")
    head = source_table[:N_LEADING].to_pydict()
    for column, value in overrides.items():
        head[column] = value if isinstance(value, list) else [value] * N_LEADING
    modified_table = pa.concat_tables(
        [pa.table(head, source_table.schema), source_table]
    )
    pq.write_table(modified_table, output_dir / f"{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "table", "changes", "compared"),
    [
        (
            gym_ols_coefficients,
            "gym_competitors",
            {"no_of_reps": None, "age": OUTLIER_VALUE},
            "true",
        ),
        (subscriber_usage_forecast, "chapter_views", CANCELLED_OVERRIDES, "true"),
        (
            subscriber_inactivity_classifier,
            "chapter_views",
            CANCELLED_OVERRIDES,
            "true",
        ),
        (
            house_price_regression,
            "house_sales",
            {"price": None, "bedrooms": OUTLIER_VALUE},
            "true",
        ),
        (
            house_holdout_metrics,
            "house_sales",
            {"sale_id": HOLDOUT_IDS, "bedrooms": OUTLIER_VALUE},
            "split_name = 'train'",
        ),
        (
            usage_monthly_backtest,
            "chapter_views",
            FUTURE_DATE_OVERRIDES,
            "year(month_start) < 2031",
        ),
    ],
)
def test_fits_ignore_outliers_outside_training_split(
    spark, small_dir, tmp_path, query, table, changes, compared
):
    modified_dir = write_with_leading_rows(small_dir, table, changes, tmp_path)
    before, after = (
        query(spark, path).where(compared).collect()
        for path in (small_dir, modified_dir)
    )
    assert before
    assert_same_rows(after, before)


@pytest.mark.parametrize("offset", [0, 1e7])
@pytest.mark.parametrize(
    "changes", [{"lat": None}, {"lat": float(OUTLIER_VALUE), "price": None}]
)
def test_pairwise_correlation_ignores_offsets_and_incomplete_pairs(
    spark, small_dir, tmp_path, changes, offset
):
    modified_dir = write_with_leading_rows(small_dir, "house_sales", changes, tmp_path)
    original_df, modified_df = (
        read_table(spark, path, "house_sales") for path in (small_dir, modified_dir)
    )
    before, after = (
        correlation_array(sales_df, ["lat", "price"], "pairwise")
        for sales_df in (
            original_df,
            modified_df.withColumn("lat", modified_df.lat + offset),
        )
    )
    assert after == pytest.approx(before, abs=1e-8)
