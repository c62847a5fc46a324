"""Input tables, each stored as a ``<table>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

# The first column of each model input is its record ID; rows with the same ID are duplicates.
COLUMN_TYPES = {
    "gym_competitors": {
        "competitor_id": "bigint",
        "gender": "string",
        "age": "int",
        "height": "double",
        "weight": "double",
        "no_of_reps": "int",
    },
    "house_sales": {
        "sale_id": "bigint",
        "house_id": "bigint",
        "sale_date": "string",
        "price": "double",
        "bedrooms": "int",
        "bathrooms": "double",
        "sqft_living": "int",
        "sqft_lot": "int",
        "floors": "double",
        "waterfront": "int",
        "view_rating": "int",
        "condition_rating": "int",
        "grade": "int",
        "sqft_above": "int",
        "yr_built": "int",
        "yr_renovated": "int",
        "zipcode": "int",
        "lat": "double",
        "lon": "double",
        "sqft_living15": "int",
        "sqft_lot15": "int",
    },
    "chapter_views": {
        "observation_id": "bigint",
        "subscriber_id": "bigint",
        "observation_date": "date",
        "is_cancelled": "boolean",
        "payment_method_type": "string",
        "country": "string",
        "rebill_period_in_months": "int",
        "first_sub": "int",
        "age": "int",
        "all_time_views": "int",
        "last_month_views": "int",
        "next_month_views": "int",
    },
    "free_trials": {
        "trial_id": "bigint",
        "started_at": "timestamp",
        "country": "string",
        "rebill_period": "int",
        "chapter_access_count": "int",
        "seconds_watched": "int",
        "payments_made": "int",
    },
    "export_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "feed": "string",
        "raw_text": "string",
    },
    "country_groups": {"country": "string", "country_group": "string"},
    "linear_terms": {
        "term_id": "bigint",
        "model_name": "string",
        "task": "string",
        "kind": "string",
        "feature": "string",
        "category": "string",
        "weight": "double",
    },
    "tree_nodes": {
        "node_id": "bigint",
        "model_name": "string",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "left_groups": "array<string>",
        "node_share": "double",
    },
}


def table_schema(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMN_TYPES[table].items()
    )


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(table_schema(table)).parquet(table_path(data_dir, table))


def read_table_with_file_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with the schema stored in its Parquet files, for audits."""
    return spark.read.parquet(table_path(data_dir, table))
