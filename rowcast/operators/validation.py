"""Row-level validation checks, used to filter model input and report why rows were rejected."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import literal
from rowcast.reports import Report


class Check(NamedTuple):
    """A SQL ``condition`` that must be true, and the rejection ``reason`` for rows that fail it."""

    reason: str
    condition: str


def filter_valid_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Keep the rows that pass every check. Uses a plain conjunction to allow predicate pushdown."""
    return df.filter(" AND ".join(f"({check.condition})" for check in checks))


def first_failure_reason(checks: Sequence[Check], default: Column) -> Column:
    """Return the reason for a row's first failed check, or ``default`` if all checks pass."""
    when_clauses = " ".join(
        f"WHEN ({check.condition}) IS NOT TRUE THEN {literal(check.reason)}"
        for check in checks
    )
    return F.coalesce(F.expr(f"CASE {when_clauses} END"), default)


def get_rejection_reasons(checks: Sequence[Check]) -> list[str]:
    """Return the reasons that ``first_failure_reason`` can assign to rejected rows."""
    return [check.reason for check in checks]


def build_rejection_report(
    checks: Sequence[Check], row_counts: Mapping[str, int]
) -> Report:
    """Report how many rows each check rejected, given row counts by ``first_failure_reason``."""
    rows = [(check.reason, row_counts.get(check.reason, 0)) for check in checks]
    return Report("reason string, n_rows bigint", rows)
