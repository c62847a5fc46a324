"""Write partitioned output in a single pass, failing if the output already exists."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.session import settings, materialize_to_parquet

OK = "ok"
ACCEPTED, QUARANTINED = "accepted", "quarantined"

WRITE_SETTINGS = {
    # Keep one writer open per output partition so that tasks do not have to sort their rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Validating many columns can generate a method that is too large for the JIT compiler.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class Screened(NamedTuple):
    """Rows that passed validation and rows that failed it. Both have a ``reason`` column."""

    accepted: DataFrame
    quarantined: DataFrame

    @classmethod
    def by_status(cls, df: DataFrame) -> "Screened":
        accepted, quarantined = (
            df.filter(F.col("status") == status).drop("status")
            for status in (ACCEPTED, QUARANTINED)
        )
        return cls(accepted, quarantined)


def write_partitioned(df: DataFrame, partition_col: str, output_dir: str) -> DataFrame:
    """Write Parquet to ``<output_dir>/<partition_col>=<value>`` and return the written rows."""
    with settings(df.sparkSession, WRITE_SETTINGS):
        return materialize_to_parquet(df, output_dir, partition_by=[partition_col])


def with_status(validated_df: DataFrame) -> DataFrame:
    """Add a ``status`` column derived from each row's ``reason``."""
    status = F.expr(f"if(reason = '{OK}', '{ACCEPTED}', '{QUARANTINED}')")
    return validated_df.withColumn("status", status)


def write_with_quarantine(validated_df: DataFrame, output_dir: str) -> Screened:
    """Store rows under ``status=accepted`` or ``status=quarantined``, by their ``reason``."""
    return Screened.by_status(
        write_partitioned(with_status(validated_df), "status", output_dir)
    )
