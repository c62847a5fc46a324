"""Inspect the raw CSV exports, and load their valid lines as typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.models.terms import LinearModels
from rowcast.plans.houses.examples import FEATURES
from rowcast.plans.houses.saved_models import value_sales
from rowcast.plans.linear_terms import read_linear_models
from rowcast.reports import JobResult, Report
from rowcast.session import new_run_folder
from rowcast.sources.csv_lines import (
    audit_files,
    infer_schemas,
    parse_by_header,
    refused_files,
)
from rowcast.sources.sinks import write_with_quarantine
from rowcast.sources.tables import COLUMN_TYPES, read_table

TABLE = "export_lines"
VALUATION_COLUMNS = {
    column: data_type
    for column, data_type in COLUMN_TYPES["house_sales"].items()
    if column in ("sale_id", "sqft_above", *FEATURES.columns)
}


def load_feed(
    lines_df: DataFrame, table: str, exact_header: bool, output_dir: str
) -> DataFrame:
    """Parse one feed's lines with the schema of ``table``; return the accepted rows as written.

    Writes ``lines/status=accepted``, ``lines/status=quarantined`` (each rejected line's raw text
    and reason) and ``refused_files`` under ``output_dir``.
    """
    return _write_parsed_lines(
        parse_by_header(lines_df, COLUMN_TYPES[table], exact_header), output_dir
    )


def value_exported_sales(
    lines_df: DataFrame, models: LinearModels, output_dir: str
) -> JobResult:
    """Predict a house price per raw line and model. Malformed lines do not affect other lines.

    Values that cannot be cast become null. They are counted per line in ``n_invalid`` and per
    column in the ``misfits`` report. Rejected lines and files are written as in ``load_feed``.
    """
    sales_df = _write_parsed_lines(
        parse_by_header(lines_df, VALUATION_COLUMNS, exact=False, lenient=True),
        output_dir,
    )
    invalid_counts = dict(
        sales_df.select(F.explode("misfits")).groupBy("col").count().collect()
    )
    report_rows = [
        (column, invalid_counts.get(column, 0)) for column in VALUATION_COLUMNS
    ]
    key_cols = ["file_id", "line_no"]
    detail_cols = ["sale_id", "n_invalid"]
    scored_df = value_sales(
        sales_df.withColumn("n_invalid", F.size("misfits")),
        models,
        key_cols + detail_cols,
    )
    return JobResult(
        scored_df.select(*key_cols, "model_name", *detail_cols, "prediction"),
        {"misfits": Report("column_name string, n_values bigint", report_rows)},
    )


def house_csv_valuation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each exported house with each saved price model, and log the invalid value counts.

    ``output_dir`` defaults to a new run folder in the shared folder; see ``value_exported_sales``.
    """
    run_dir = output_dir or new_run_folder(spark, "house-valuation")
    models = read_linear_models(spark, data_dir, "price")
    return value_exported_sales(
        _read_feed(spark, data_dir, "houses"), models, run_dir
    ).logged()


def house_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load typed house sales from the exports. Column order may differ between files.

    ``output_dir`` defaults to a new run folder in the shared folder; see ``load_feed``.
    """
    run_dir = output_dir or new_run_folder(spark, "house-load")
    return load_feed(
        _read_feed(spark, data_dir, "houses"), "house_sales", False, run_dir
    )


def subscriber_csv_multi_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load typed subscription snapshots from all exports that have exactly the expected header.

    ``output_dir`` defaults to a new run folder in the shared folder; see ``load_feed``.
    """
    run_dir = output_dir or new_run_folder(spark, "subscriber-load")
    return load_feed(
        _read_feed(spark, data_dir, "views"), "chapter_views", True, run_dir
    )


def csv_inferred_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and narrowest types, to show schema drift within a feed."""
    return infer_schemas(read_table(spark, data_dir, TABLE))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for header drift and for empty, ragged and redelivered lines."""
    return audit_files(read_table(spark, data_dir, TABLE))


def _write_parsed_lines(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    accepted_df, quarantined_df = write_with_quarantine(
        parsed_df, f"{output_dir}/lines"
    )
    refused_files(quarantined_df).write.parquet(f"{output_dir}/refused_files")
    return accepted_df.drop("reason", "raw_text")


def _read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).filter(F.col("feed") == feed)
