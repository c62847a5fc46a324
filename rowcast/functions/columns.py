"""Scalar column expressions for features, labels and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowcast.functions.sqltext import quoted

MICROSECONDS_PER_DAY = 86_400_000_000


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns. Division by zero returns null regardless of ANSI mode."""
    return F.try_divide(numerator, denominator)


def zero_if_null(column: str) -> Column:
    """Replace null with 0. Unlike ``fillna``, this preserves NaN."""
    return F.expr(f"coalesce({quoted(column)}, 0)")


def label_at_least(column: str, threshold: float) -> Column:
    """Return 1 where the column is at least ``threshold``, otherwise 0 (including for null)."""
    return F.when(F.col(column) >= threshold, 1).otherwise(0)


def label_inactive(column: str) -> Column:
    """Return 0 where the activity count is positive, otherwise 1. Null counts as inactive."""
    return F.when(F.col(column) > 0, 0).otherwise(1)


def binarize(column: str, threshold: float) -> Column:
    """Return the predicted class: 1 above ``threshold``, 0 at or below it, null for null."""
    return (F.col(column) > threshold).cast("int")


def sigmoid(score: str) -> Column:
    """Convert log-odds to a probability. Extreme scores saturate to 0 or 1, never NaN."""
    return F.expr(f"1 / (1 + exp(-{quoted(score)}))")


def total_log_loss(score: str, n_positive: str, n_negative: str) -> Column:
    """Compute the total log loss of rows with the same score from label counts. Always finite."""
    z = quoted(score)
    positive = quoted(n_positive)
    negative = quoted(n_negative)
    return F.expr(
        f"({positive} + {negative}) * log1p(exp(-abs({z})))"
        f" + if({z} > 0, {negative}, {positive}) * abs({z})"
    )


def month_start(date: str) -> Column:
    return F.trunc(date, "month")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({quoted(timestamp)})"
    day = MICROSECONDS_PER_DAY
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {day})) div {day}))"
    )
