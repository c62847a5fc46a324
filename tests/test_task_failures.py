"""Jobs return the same result when every input task fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rowcast.plans.exports import sql as export_sql
from rowcast.plans.exports.loading import load_feed
from rowcast.plans.houses.pricing import fit_prices
from rowcast.plans.subscribers.inactivity import fit_inactivity
from rowcast.plans.trials.conversion import fit_conversion
from rowcast.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows


def fail_first_attempt(df: DataFrame) -> DataFrame:
    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("made-up failure")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (fit_prices, "house_sales"),
        (fit_inactivity, "chapter_views"),
        (fit_conversion, "free_trials"),
    ],
)
def test_task_retries_do_not_double_count_training_rows(spark, odd_dir, job, table):
    df = read_table(spark, odd_dir, table)
    baseline = job(df)
    retried = job(fail_first_attempt(df))
    assert retried.reports["left_out"] == baseline.reports["left_out"]
    assert_same_rows(retried.table.collect(), baseline.table.collect(), 1e-7)


def test_task_retries_do_not_duplicate_loaded_rows(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "export_lines").filter("feed = 'houses'")
    loaded_df = load_feed(
        fail_first_attempt(lines_df), "house_sales", False, str(tmp_path)
    )
    assert_matches_sql(loaded_df, odd_dir, export_sql.HOUSE_LOAD_SQL)
