"""Map categorical values to a few groups, as a column expression or a named SQL function."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.sqltext import is_in, literal, quoted


@dataclass(frozen=True)
class CategoryGrouping:
    """Preserve ``kept`` values, map group members to their group name and the rest to ``default``.

    Matching is exact, and null maps to ``default``.
    """

    kept: Sequence[str]
    groups: Mapping[str, Sequence[str]]
    default: str

    def apply(self, column: str) -> Column:
        return F.expr(self._case(quoted(column)))

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the grouping as a session-scoped SQL function called ``name``.

        Spark inlines SQL functions, so this has no overhead compared with ``apply``.
        """
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(category STRING) "
            f"RETURNS STRING RETURN {self._case('category')}"
        )

    def _case(self, value: str) -> str:
        group_cases = " ".join(
            f"WHEN {is_in(value, members)} THEN {literal(group)}"
            for group, members in self.groups.items()
        )
        return (
            f"CASE WHEN {is_in(value, self.kept)} THEN {value} {group_cases} "
            f"ELSE {literal(self.default)} END"
        )


# Markets that keep their own category, and the codes grouped as Europe. Greece is EL, not GR.
COUNTRY_GROUPING = CategoryGrouping(
    kept=["GB", "US", "IN", "UNKNOWN"],
    groups={
        "EUROPE": (
            "AT BE BG CH CY CZ DE DK EE EL ES EU FI FR HR HU "
            "IE IS IT LI LT LU LV MT NL NO PL PT RO SE SI SK"
        ).split()
    },
    default="OTHER",
)
