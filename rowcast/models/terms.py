"""Score rows with linear or logistic models that are stored as a table of terms.

A term has a ``model_name``, a ``kind``, a ``feature``, a ``category`` and a ``weight``. An
``intercept`` adds its weight, a ``number`` adds its weight times the feature, and a ``category``
adds its weight where the feature, cast to string, equals the category.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rowcast.functions.sqltext import array_of, literal, quoted
from rowcast.operators.bounded import collect_bounded, fetch_if_small
from rowcast.operators.lookup import join_lookup, text_lookup_sql
from rowcast.operators.reshape import stack
from rowcast.reports import create_local_df

INTERCEPT = "intercept"
NUMBER = "number"
CATEGORY = "category"

MAX_INLINE_TERMS = 1024
MAX_MODEL_INPUTS = 100_000


class LinearModels:
    """The linear models stored in a terms table.

    Small tables are inlined into the query plan, so scoring is a simple projection. Larger tables
    are joined to the input instead.
    """

    def __init__(self, terms: DataFrame):
        self.terms = terms.select("model_name", "kind", "feature", "category", "weight")
        self._held = fetch_if_small(self.terms, MAX_INLINE_TERMS)

    @cached_property
    def names(self) -> list[str]:
        return sorted({term.model_name for term in self._inputs})

    def name_table(self) -> DataFrame:
        names = [(name,) for name in self.names]
        return create_local_df(self.terms.sparkSession, names, "model_name string")

    def category_weights(self, feature: str) -> DataFrame:
        """Return ``model_name``, ``category`` and ``weight`` for a categorical feature's terms."""
        feature_terms = self.terms.filter(
            f"kind = '{CATEGORY}' AND feature = {literal(feature)}"
        )
        return feature_terms.select("model_name", "category", "weight")

    def score(self, df: DataFrame, output: str) -> DataFrame:
        """Return one row per input row and model, with ``model_name`` and the linear predictor.

        The predictor is null if any numeric feature used by the model is null.
        """
        if self._held is None:
            return self._score_by_joins(df, output)
        score_exprs = {
            name: _linear_predictor_sql(
                df, (term[1:] for term in self._held if term.model_name == name)
            )
            for name in self.names
        }
        return stack(df, score_exprs, "model_name", output, keep=df.columns)

    @cached_property
    def _inputs(self) -> list[Row]:
        """Rows listing each model's input features and their term kinds."""
        if self._held is not None:
            return self._held
        inputs = self.terms.select("model_name", "kind", "feature").distinct()
        return collect_bounded(
            inputs, MAX_MODEL_INPUTS, "pairs of a model and an input column"
        )

    def _features(self, kind: str) -> list[str]:
        return sorted({term.feature for term in self._inputs if term.kind == kind})

    def _score_by_joins(self, df: DataFrame, output: str) -> DataFrame:
        numeric_features = self._features(NUMBER)
        numeric_weights = array_of(
            f"sum(if(kind = '{NUMBER}' AND feature = {literal(feature)}, weight, NULL))"
            for feature in numeric_features
        )
        coefficients_df = self.terms.groupBy("model_name").agg(
            F.expr(f"sum(if(kind = '{INTERCEPT}', weight, 0)) AS _intercept"),
            F.expr(f"CAST({numeric_weights} AS array<double>) AS _numbers"),
        )
        model_name_expr = f"explode({array_of(map(literal, self.names))}) AS model_name"
        joined_df = join_lookup(
            df.selectExpr("*", model_name_expr), coefficients_df, ["model_name"]
        )
        addends = ["_intercept"] + [
            f"if(_numbers[{index}] IS NULL, 0, _numbers[{index}] * {quoted(feature)})"
            for index, feature in enumerate(numeric_features)
        ]
        for index, feature in enumerate(self._features(CATEGORY)):
            weights = self.category_weights(feature).toDF(
                "model_name", "_category", f"_w{index}"
            )
            keyed_df = joined_df.withColumn(
                "_category", F.expr(f"string({quoted(feature)})")
            )
            joined_df = join_lookup(keyed_df, weights, ["model_name", "_category"])
            addends.append(f"coalesce(_w{index}, 0)")
        score_expr = f"{' + '.join(addends)} AS {quoted(output)}"
        return joined_df.selectExpr(*map(quoted, df.columns), "model_name", score_expr)


def _linear_predictor_sql(
    df: DataFrame, terms: Iterable[tuple[str, str, str, float]]
) -> str:
    """Build a SQL expression over ``df`` from one model's (kind, feature, category, weight) terms.

    The intercept is added first, then numeric and categorical terms, each sorted by feature name.
    Join-based scoring uses the same order, so floating-point results are identical regardless of
    the scoring strategy or the order of the input terms.
    """
    intercept = 0.0
    numeric = Counter()
    categorical = defaultdict(Counter)
    for kind, feature, category, weight in terms:
        if kind == INTERCEPT:
            intercept += weight
        elif kind == NUMBER:
            numeric[feature] += weight
        elif weight:
            categorical[feature][category] += weight
    products = (
        f"{quoted(feature)} * {literal(numeric[feature])}"
        for feature in sorted(numeric)
    )
    lookups = (
        text_lookup_sql(df, feature, categorical[feature])
        for feature in sorted(categorical)
    )
    return " + ".join(
        [literal(intercept), *products, *(f"coalesce({x}, 0D)" for x in lookups)]
    )
