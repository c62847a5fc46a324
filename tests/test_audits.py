"""Check the audit queries against hand-computed results on small synthetic inputs."""

from datetime import date

import pytest

from rowcast.plans.exports.loading import csv_file_audit, csv_inferred_schemas
from rowcast.plans.subscribers.profile import subscriber_unseen_categories
from rowcast.reports import create_local_df
from rowcast.sources.tables import table_path, table_schema
from tests.compare import assert_same_rows

# Synthetic, deliberately malformed CSV exports. None marks a missing line.
FILES = {
    1: ["a,b", "1,true", '"2",FALSE', "", "3"],
    2: ["a,b", "1,true", "9999999999,"],
    3: ["b,a", "2024-02-29,2.5", "2024-03-01,1.2e+006"],
    4: ["a,c", "2024-02-30,", "x,y,z"],
    5: [None, "3", ""],
}


@pytest.fixture
def exports(spark, tmp_path) -> str:
    rows = [
        (file_id, line_no, "gym", line)
        for file_id, lines in FILES.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    df = create_local_df(spark, rows, table_schema("export_lines"))
    df.write.parquet(table_path(tmp_path, "export_lines"))
    return str(tmp_path)


def test_file_audit(spark, exports):
    expected = [
        ("gym", 1, "ok", 4, 1, 1, 0),
        ("gym", 2, "ok", 2, 0, 0, 1),
        ("gym", 3, "reordered", 2, 0, 0, 0),
        ("gym", 4, "different", 2, 0, 1, 0),
        ("gym", 5, "different", 2, 1, 1, 1),
    ]
    assert_same_rows(csv_file_audit(spark, exports).collect(), expected)


def test_inferred_schemas(spark, exports):
    expected = [
        (1, 1, "a", "int", 2, 0),
        (1, 2, "b", "boolean", 2, 0),
        (2, 1, "a", "bigint", 2, 0),
        (2, 2, "b", "boolean", 1, 1),
        (3, 1, "b", "date", 2, 0),
        (3, 2, "a", "double", 2, 0),
        (4, 1, "a", "string", 1, 0),
        (4, 2, "c", "string", 0, 1),
    ]
    assert_same_rows(csv_inferred_schemas(spark, exports).collect(), expected)


def test_unseen_categories(spark, tmp_path):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    snapshots = [
        (date(2024, 6, 30), False, country)
        for country in ("GB", "gb", "gb", "US", None)
    ]
    snapshots += [
        (may, False, "GB"),
        (may, True, "US"),
        (may, None, "US"),
        (None, False, "US"),
    ]
    schema = "observation_date date, is_cancelled boolean, country string"
    create_local_df(spark, snapshots, schema).write.parquet(
        table_path(tmp_path, "chapter_views")
    )
    expected = [(may, "country", 1, 0, 1, 1), (june, "country", 5, 1, 3, 2)]
    for column in ("payment_method_type", "rebill_period_in_months"):
        expected += [(may, column, 1, 1, 0, 0), (june, column, 5, 5, 0, 0)]
    assert_same_rows(
        subscriber_unseen_categories(spark, str(tmp_path)).collect(), expected
    )
