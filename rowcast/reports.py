"""Containers for small report tables and job results."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger("rowcast")

# Longer values are printed in full, but do not widen the column for other rows.
_MAX_PADDING = 48


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows without starting a job or a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@dataclass(frozen=True)
class Report:
    """An in-memory model summary, such as metrics or coefficients. Its size scales with the model.

    ``schema`` is a DDL string of scalar columns.
    """

    schema: str
    rows: Sequence[Sequence]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.rows, self.schema)

    def __str__(self) -> str:
        header = [field.split()[0] for field in self.schema.split(",")]
        lines = [header, *([str(value) for value in row] for row in self.rows)]
        widths = [min(max(map(len, column)), _MAX_PADDING) for column in zip(*lines)]
        return "\n".join(
            "  ".join(map(str.ljust, line, widths)).rstrip() for line in lines
        )


class Saveable(Protocol):
    def save(self, spark: SparkSession, folder: str) -> None:
        """Write all artifacts required for scoring to a new folder."""


@dataclass(frozen=True)
class JobResult:
    """A job's main output table (lazy and distributed), reports and optional fitted model."""

    table: DataFrame
    reports: Mapping[str, Report]
    model: Saveable | None = None

    def report(self, name: str) -> DataFrame:
        return self.reports[name].to_frame(self.table.sparkSession)

    def logged(self) -> DataFrame:
        """Log the reports to the ``rowcast`` logger and return the main table."""
        for name, report in self.reports.items():
            log.info("%s\n%s", name, report)
        return self.table

    def write(self, folder: str) -> None:
        """Write ``result``, ``model`` and each report as Parquet. Fail if the output exists."""
        self.table.write.parquet(f"{folder}/result")
        if self.model is not None:
            self.model.save(self.table.sparkSession, f"{folder}/model")
        for name in self.reports:
            self.report(name).coalesce(1).write.parquet(f"{folder}/{name}")
