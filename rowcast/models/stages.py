"""MLlib ``Pipeline`` stages for mean imputation, linear models and tree models.

The stages use plain columns, so a pipeline needs no indexer, encoder or assembler. All fitted state
is stored in params, so a ``PipelineModel`` containing these stages can be saved and loaded.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasElasticNetParam,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRegParam,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import all_finite, finite_or, literal, quoted
from rowcast.models.fitted import FittedModel, Penalty, score_with_terms
from rowcast.models.least_squares import linear_trainer
from rowcast.models.trees import SAVED_TREES_SCHEMA, TreeModels
from rowcast.models.tuning import fit_single_model
from rowcast.operators.encoding import Features
from rowcast.operators.profile import compute_finite_means
from rowcast.operators.split import TRAIN
from rowcast.reports import create_local_df


def _make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)


class _HasFeatures(HasInputCols):
    categoricalCols = _make_param(
        "categoricalCols", "the input columns that are categories"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(categoricalCols=[])

    def _features(self) -> Features:
        return Features(
            tuple(self.getInputCols()), tuple(self.getOrDefault(self.categoricalCols))
        )


class MeanFillerModel(_Stage, Model):
    """Imputes null, NaN and infinite values, and records the count per row in ``n_filled``."""

    means = _make_param("means", "the stand-in for each column")

    def _transform(self, df: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        n_filled_expr = " + ".join(
            f"int(NOT ({all_finite(column)}))" for column in means
        )
        imputed_cols = {
            name: F.expr(finite_or(name, literal(mean))) for name, mean in means.items()
        }
        return df.withColumn("n_filled", F.expr(n_filled_expr)).withColumns(
            imputed_cols
        )


class MeanFiller(_Stage, Estimator, HasInputCols):
    """Computes column means for imputation.

    Unlike ``Imputer``, it ignores infinities and uses 0 for columns with no finite values.
    """

    def _fit(self, df: DataFrame) -> MeanFillerModel:
        return MeanFillerModel(means=compute_finite_means(df, self.getInputCols()))


class LinearScorer(_Stage, Model, HasPredictionCol):
    """Adds the linear predictor: a prediction for least squares, log-odds for logistic."""

    terms = _make_param("terms", "the rows of the model's table of terms")

    @classmethod
    def of(cls, model: FittedModel, **kwargs) -> "LinearScorer":
        return cls(terms=model.term_rows(), **kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return score_with_terms(
            df, self.getOrDefault(self.terms), self.getPredictionCol()
        )


class LeastSquares(
    _Stage,
    Estimator,
    _HasFeatures,
    HasLabelCol,
    HasPredictionCol,
    HasRegParam,
    HasElasticNetParam,
):
    """Fits the categorical encoding and a penalised linear regression in a single scan."""

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(regParam=0.0)

    def _fit(self, df: DataFrame) -> LinearScorer:
        train_df = df.withColumns(
            {"label": F.col(quoted(self.getLabelCol())), "part": F.lit(TRAIN)}
        )
        penalty = Penalty(self.getRegParam(), self.getElasticNetParam())
        model = fit_single_model(
            linear_trainer(train_df, self._features()), [TRAIN], penalty
        )
        return LinearScorer.of(model, predictionCol=self.getPredictionCol())


class TreeScorer(_Stage, Model, _HasFeatures, HasProbabilityCol):
    """Adds the probability of label 1 predicted by a single tree or forest."""

    nodes = _make_param("nodes", "the rows of the model's table of nodes")

    @classmethod
    def of(cls, models: TreeModels, name: str, **kwargs) -> "TreeScorer":
        if name not in models.probability_columns:
            raise KeyError(f"There is no model named {name}.")
        return cls(
            nodes=[node for node in models.node_rows() if node[0] == name],
            inputCols=models.features.columns,
            categoricalCols=models.features.categorical,
            **kwargs,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        nodes_df = create_local_df(
            df.sparkSession, self.getOrDefault(self.nodes), SAVED_TREES_SCHEMA
        )
        model = TreeModels.from_table(nodes_df, self._features())
        return model.with_probabilities(df).toDF(*df.columns, self.getProbabilityCol())
