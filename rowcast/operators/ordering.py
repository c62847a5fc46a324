"""Order-dependent operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.functions.sqltext import quoted
from rowcast.operators.bounded import checkpoint_and_measure
from rowcast.operators.lookup import join_lookup
from rowcast.session import checkpoint

MAX_WINDOW_ROWS = 500_000
# Spark samples at most a million rows for range boundaries, so more blocks would only add skew.
MAX_BLOCKS = 50_000

_BUCKETS_PER_RANK = 8


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<count>_so_far`` and a group total ``<count>_in_all``.

    ``by`` must be non-null, and ``order`` must be unique within each group. Inputs of up to
    ``MAX_WINDOW_ROWS`` rows use a plain window. Larger inputs are range-partitioned into blocks;
    each block is summed independently and then offset by the totals of the preceding blocks.
    """

    def sum_over_window(suffix: str, window: Window) -> dict[str, Column]:
        return {
            f"{column}_{suffix}": F.sum(column).over(window) for column in count_cols
        }

    def build_running_sums(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return sum_over_window(
            "so_far", window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    df, n_rows, _ = checkpoint_and_measure(df)
    group_window = Window.partitionBy(*by)
    if n_rows <= MAX_WINDOW_ROWS:
        return df.withColumns(
            build_running_sums(*by) | sum_over_window("in_all", group_window)
        )

    # Range boundaries are sampled, so checkpoint to keep each row's block assignment stable.
    partitioned_df = df.repartitionByRange(
        min(n_rows // MAX_WINDOW_ROWS + 1, MAX_BLOCKS), *by, *order
    )
    blocks_df = checkpoint(partitioned_df.withColumn("_block", F.spark_partition_id()))
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        blocks_df.groupBy(*by, "_block")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .withColumns(
            sum_over_window("before", preceding_window)
            | sum_over_window("in_all", group_window)
        )
        .drop(*count_cols)
    )
    adjusted_totals = {
        f"{column}_so_far": F.col(f"{column}_so_far") + F.zeroifnull(f"{column}_before")
        for column in count_cols
    }
    return (
        join_lookup(
            blocks_df.withColumns(build_running_sums(*by, "_block")),
            offsets_df,
            [*by, "_block"],
        )
        .withColumns(adjusted_totals)
        .drop("_block", *(f"{column}_before" for column in count_cols))
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], k: int, rank: str
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark applies the limit within each input partition first, so only candidate rows are shuffled.
    """
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank) <= k)


def top_k_distinct(
    df: DataFrame, by: Sequence[str], score: str, key: str, k: int, rank: str
) -> DataFrame:
    """Keep the top ``k`` distinct keys by ``score`` per group. A key's rows must be identical.

    Ties are broken by the smallest key. Deduplicating first would shuffle every row, so a first
    pass hashes the keys into buckets and takes each bucket's maximum score. These maxima belong to
    distinct keys, so the k-th highest is a lower bound that filters rows before deduplication.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS_PER_RANK * k)).alias("_bucket")
    bucket_max_df = df.groupBy(*by, bucket).agg(F.max(score).alias("_floor"))
    lower_bounds_df = top_k(bucket_max_df, by, [F.desc("_floor")], k, rank).filter(
        F.col(rank) == k
    )
    candidates_df = (
        join_lookup(df, lower_bounds_df.select(*by, "_floor"), by)
        .filter(f"_floor IS NULL OR {quoted(score)} >= _floor")
        .drop("_floor")
    )
    return top_k(candidates_df.distinct(), by, [F.desc(score), key], k, rank)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Nulls sort lowest.

    Uses an aggregation, so a hot key is reduced to one row per input partition before the shuffle.
    """
    payload_cols = [
        column for column in df.columns if column not in [*keys, *version_cols]
    ]
    latest = F.max(F.struct(*map(quoted, [*version_cols, *payload_cols]))).alias(
        "_latest"
    )
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, "_latest.*")
        .select(*map(quoted, df.columns))
    )


def preview(df: DataFrame, n_rows: int = 20, order: Sequence[str] = ()) -> DataFrame:
    """Return up to ``n_rows`` rows for inspection.

    With ``order`` the result is deterministic, at the cost of a full scan. Without it, the scan
    stops as soon as the limit is reached.
    """
    return (df.orderBy(*order) if order else df).limit(n_rows)
