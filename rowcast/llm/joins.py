"""Size- and skew-aware joins between a large DataFrame and a table derived from it."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowcast.operators.bounded import checkpoint_and_measure
from rowcast.session import checkpoint

MAX_BROADCAST_BYTES = 16 * 2**20

ROWS_PER_SALT = 50_000
# Only the hottest keys are salted. Any other key has too small a share of the rows to cause skew.
MAX_SALTED_KEYS = 100_000


def join_by_doc_id(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results`` on ``doc_id``, broadcasting them when small to avoid shuffling text."""
    results, _, n_bytes = checkpoint_and_measure(results)
    can_broadcast = n_bytes <= MAX_BROADCAST_BYTES
    return docs.join(
        results.hint("broadcast" if can_broadcast else "merge"), "doc_id", how
    )


def join_group_aggregates(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join group aggregates back to ``df`` on ``key``, salting hot keys to handle skew.

    ``groups`` has one row per key, with the group's row count in ``n_rows``. It grows with the
    corpus, so it is never broadcast. The number of salts for a hot key scales with its row count.
    """
    observation = Observation()
    groups = checkpoint(groups.observe(observation, F.max("n_rows").alias("largest")))
    if (observation.get["largest"] or 0) <= ROWS_PER_SALT:
        return df.join(groups.hint("merge"), key, how)
    hot_keys = (
        groups.filter(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, F.ceil(F.col("n_rows") / ROWS_PER_SALT).alias("n_salts"))
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_rows, replicated_groups = (
        side.join(F.broadcast(hot_keys), key, "left")
        .withColumn("salt", salt)
        .drop("n_salts")
        for side, salt in ((df, row_salt), (groups, all_salts))
    )
    return salted_rows.join(replicated_groups.hint("merge"), [key, "salt"], how).drop(
        "salt"
    )
