"""Deterministic training, validation and holdout splits.

A row's split depends only on a hash of its key. Unlike ``randomSplit``, this needs no sort, keeps
duplicates together, and is stable under repartitioning, new rows and executor loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import array_of, literal, quoted
from rowcast.operators.validation import Check
from rowcast.session import new_run_folder
from rowcast.sources.sinks import write_partitioned

N_BUCKETS = 10_000

TRAIN, HOLDOUT = "train", "holdout"
FIT, VALIDATION = "fit", "validation"
TRAINING_PARTS = (FIT, VALIDATION)


def bucket(key: str, seed: int, portable: bool = True) -> Column:
    """Hash keys uniformly into ``range(N_BUCKETS)``. A null key raises an error.

    The portable hash, which any engine can reproduce, is the first 8 hex digits of the MD5 of
    ``<seed>:<key>``. The alternative is Spark's xxhash64, which costs a tenth as much but is
    type-sensitive, so an int and an equal bigint hash differently.
    """
    column = quoted(key)
    if portable:
        hash_expr = (
            f"bigint(conv(substr(md5(concat('{seed}:', {column})), 1, 8), 16, 10))"
        )
    else:
        hash_expr = f"xxhash64({seed}, {column})"
    error_message = literal(f"Cannot split on a null {key}")
    return F.expr(
        f"if({column} IS NULL, raise_error({error_message}), int(pmod({hash_expr}, {N_BUCKETS})))"
    )


@dataclass(frozen=True)
class Split:
    """Holds out a fraction of all rows, and reserves a fraction of the rest for validation."""

    key: str
    holdout: float = 0.0
    validation: float = 0.0
    seed: int = 42
    portable: bool = True

    def __post_init__(self) -> None:
        if not (0 <= self.holdout < 1 and 0 <= self.validation < 1):
            raise ValueError("Shares must be at least 0 and below 1.")

    @property
    def has_key(self) -> Check:
        """The non-null key check that rows must pass before they can be assigned to a split."""
        return Check("no_id", f"{quoted(self.key)} IS NOT NULL")

    def bucket(self) -> Column:
        return bucket(self.key, self.seed, self.portable)

    def side(self, precomputed_bucket: Column | None = None) -> Column:
        """Assign ``train`` or ``holdout``. Pass ``precomputed_bucket`` to avoid hashing twice."""
        bucket_id = self.bucket() if precomputed_bucket is None else precomputed_bucket
        return F.when(_in_last_fraction(self.holdout, bucket_id), HOLDOUT).otherwise(
            TRAIN
        )

    def part(self) -> Column:
        """Assign ``fit``, ``validation`` or ``holdout``. The validation split uses ``seed + 1``."""
        validation_bucket = bucket(self.key, self.seed + 1, self.portable)
        return (
            F.when(_in_last_fraction(self.holdout, self.bucket()), HOLDOUT)
            .when(_in_last_fraction(self.validation, validation_bucket), VALIDATION)
            .otherwise(FIT)
        )

    def fold(self, n_folds: int) -> Column:
        """Return the zero-based cross-validation fold."""
        return self.bucket() % n_folds


def split_without_key(
    df: DataFrame, holdout: float, seed: int = 42, folder: str | None = None
) -> DataFrame:
    """Add ``split_name`` to rows without a key, assigning each row independently at random.

    Assignments depend on row order, so the same files and settings give the same split. The result
    is materialized once, under ``split_name=train`` and ``split_name=holdout`` in ``folder`` (by
    default a new run folder in the shared folder). ``randomSplit`` recomputes each split instead,
    and can drop or duplicate rows if the input order changes.
    """
    if not 0 <= holdout < 1:
        raise ValueError("The share must be at least 0 and below 1.")
    split_df = df.withColumn(
        "split_name", F.when(F.rand(seed) < holdout, HOLDOUT).otherwise(TRAIN)
    )
    return write_partitioned(
        split_df, "split_name", folder or new_run_folder(df.sparkSession, "split")
    )


def compute_split_balance(
    df: DataFrame, split: Split, entity_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, measure means, ``n_entities`` and ``n_also_in_fit`` per ``part``.

    Measures must be non-null. Rows are pre-aggregated per entity before the only large shuffle, so
    entities with many rows do not cause skew.
    """
    parts = (FIT, VALIDATION, HOLDOUT)
    value_exprs = ["1", *map(quoted, measures)]
    totals = [
        F.expr(
            array_of(f"sum(if(part = '{part}', {expr}, 0))" for expr in value_exprs)
        ).alias(part)
        for part in parts
    ]
    entity_totals_df = (
        df.withColumn("part", split.part())
        .groupBy(entity_col)
        .agg(*totals)
        .withColumn("in_fit", F.expr(f"{FIT}[0] > 0"))
    )
    means = [
        F.expr(f"sum(totals[{index}]) / sum(totals[0])").alias(measure)
        for index, measure in enumerate(measures, start=1)
    ]
    return (
        entity_totals_df.unpivot(["in_fit"], list(parts), "part", "totals")
        .filter("totals[0] > 0")
        .groupBy("part")
        .agg(
            F.expr("bigint(sum(totals[0])) AS n_rows"),
            *means,
            F.expr("count(*) AS n_entities"),
            F.expr("count_if(in_fit) AS n_also_in_fit"),
        )
    )


def _in_last_fraction(fraction: float, bucket_id: Column) -> Column:
    return bucket_id >= round(N_BUCKETS * (1 - fraction)) if fraction else F.lit(False)
