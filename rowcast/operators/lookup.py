"""Lookups that use an inline map, a broadcast join or a salted join, depending on table size."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowcast.functions.sqltext import map_lookup, quoted
from rowcast.operators.bounded import checkpoint_and_measure, fetch_if_small
from rowcast.reports import create_local_df

MAX_INLINE_ENTRIES = 256
MAX_BROADCAST_BYTES = 64 * 2**20

ROWS_PER_SALT = 2_000_000
# Salt at most this many of the hottest keys. Other keys hold too few of the rows to need salting.
MAX_SALTED_KEYS = 100_000
# Key frequencies in a stream are not known in advance, so every key gets this many salts.
STREAM_SALTS = 32

_PLAIN_INTEGER = re.compile("0|-?[1-9][0-9]{0,18}")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` with ``lookup_df``, which must have one row per join key.

    A small lookup table is broadcast. A larger one uses a shuffle join, with each hot key salted in
    proportion to its row count. The salt is derived from the input partition ID, so it spreads even
    identical rows and stays the same when a task is retried.
    """
    lookup_df, _, n_bytes = checkpoint_and_measure(lookup_df)
    if n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    df, lookup_df = _with_salt_counts(df, lookup_df, join_keys)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % F.col("_n_salts"))
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr("explode(sequence(0, _n_salts - 1))")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop(
        "_salt", "_n_salts"
    )


def _with_salt_counts(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> list[DataFrame]:
    """Add ``_n_salts`` to both sides of the join. It is 1 unless a key is hot or ``df`` streams."""
    if df.isStreaming:
        return [
            side.withColumn("_n_salts", F.lit(STREAM_SALTS)) for side in (df, lookup_df)
        ]
    df, lookup_df = (
        side.withColumn("_hash", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    counts_df = df.groupBy("_hash").count().filter(F.col("count") > ROWS_PER_SALT)
    salt_counts = [
        (key_hash, math.ceil(n_rows / ROWS_PER_SALT))
        for key_hash, n_rows in counts_df.orderBy(F.desc("count")).take(MAX_SALTED_KEYS)
    ]
    hot_keys_df = F.broadcast(
        create_local_df(df.sparkSession, salt_counts, "_hash bigint, _n_salts int")
    )
    joined_dfs = (
        side.join(hot_keys_df, "_hash", "left").drop("_hash")
        for side in (df, lookup_df)
    )
    return [side.fillna(1, "_n_salts") for side in joined_dfs]


def translate(
    df: DataFrame, column: str, lookup_df: DataFrame, output: str
) -> DataFrame:
    """Add ``output`` by looking up ``column``, cast to a string, in a (key, value) table.

    Unmatched rows get null. A small table is inlined in the query plan to avoid a join.
    """
    entries = fetch_if_small(lookup_df, MAX_INLINE_ENTRIES)
    if entries is not None:
        return translate_with_entries(
            df, column, dict(entries), output, lookup_df.dtypes[1][1]
        )
    keyed_df = df.withColumn("_key", F.expr(f"string({quoted(column)})")).drop(output)
    return join_lookup(keyed_df, lookup_df.toDF("_key", output), ["_key"]).drop("_key")


def translate_with_entries(
    df: DataFrame,
    column: str,
    entries: Mapping[str, object],
    output: str,
    data_type: str,
) -> DataFrame:
    """Like ``translate``, but for an in-memory mapping. List the most frequent keys first."""
    if len(entries) > MAX_INLINE_ENTRIES:
        lookup_df = create_local_df(
            df.sparkSession, entries.items(), f"text string, value {data_type}"
        )
        return translate(df, column, lookup_df, output)
    lookup_expr = text_lookup_sql(df, column, entries)
    return df.withColumn(output, F.expr(f"CAST({lookup_expr} AS {data_type})"))


def text_lookup_sql(df: DataFrame, column: str, entries: Mapping[str, object]) -> str:
    """Build SQL that looks up ``column`` in a small string-keyed mapping, giving null if unmatched.

    Integer columns are compared numerically to avoid casting every row's value to a string.
    """
    if not isinstance(df.schema[column].dataType, IntegralType):
        return map_lookup(f"string({quoted(column)})", entries)
    integer_keys = filter(_PLAIN_INTEGER.fullmatch, entries)
    return map_lookup(quoted(column), {int(key): entries[key] for key in integer_keys})
