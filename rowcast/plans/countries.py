"""Country grouping shared by the trial and subscription plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.grouping import COUNTRY_GROUPING
from rowcast.operators.lookup import translate

GROUPING_FUNCTION = "group_country"


def with_country_group(df: DataFrame, lookup_df: DataFrame | None = None) -> DataFrame:
    """Add ``country_group`` by exact match on ``country``. Unmatched and null values get ``OTHER``.

    ``lookup_df`` maps ``country`` to ``country_group``. If omitted, the built-in grouping is used
    and also registered as the SQL function ``group_country(country)``.
    """
    if lookup_df is None:
        COUNTRY_GROUPING.register(df.sparkSession, GROUPING_FUNCTION)
        return df.withColumn(
            "country_group", F.call_function(GROUPING_FUNCTION, "country")
        )
    mapped_df = translate(
        df, "country", lookup_df.select("country", "country_group"), "country_group"
    )
    default_group = F.lit(COUNTRY_GROUPING.default)
    return mapped_df.withColumn(
        "country_group", F.coalesce("country_group", default_group)
    )
