"""Tests that fitted models work as MLlib pipeline stages, including after saving and loading."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer

from rowcast.models.stages import MeanFiller, TreeScorer
from rowcast.plans.houses.pricing import build_price_pipeline
from rowcast.plans.trials.examples import read_examples
from rowcast.plans.trials.saved_models import read_tree_models
from rowcast.reports import create_local_df
from rowcast.sources.tables import read_table


def test_pipeline_model_with_mllib_stage_save_load_round_trip(spark, odd_dir, tmp_path):
    sales = read_table(spark, odd_dir, "house_sales")
    binarizer = Binarizer(threshold=500_000, inputCol="prediction", outputCol="is_dear")
    pipeline_model = Pipeline(
        stages=[*build_price_pipeline().getStages(), binarizer]
    ).fit(sales.filter("abs(price) < 1e9"))
    pipeline_model.save(f"{tmp_path}/chain")
    before, after = (
        model.transform(sales).select("sale_id", "prediction", "is_dear").collect()
        for model in (pipeline_model, PipelineModel.load(f"{tmp_path}/chain"))
    )
    assert before == after
    assert {row.is_dear for row in after} == {0, 1}


def test_forest_pipeline_stage_matches_direct_scoring(spark, small_dir, tmp_path):
    models = read_tree_models(spark, small_dir)
    trials = read_examples(spark, small_dir)
    forest_name = max(models.trees, key=lambda tree_id: tree_id.tree_no).model_name
    PipelineModel([TreeScorer.of(models, forest_name, probabilityCol="p")]).save(
        f"{tmp_path}/chain"
    )
    pipeline_scores = PipelineModel.load(f"{tmp_path}/chain").transform(trials)
    direct_scores = (
        models.score(trials).filter(f"model_name = '{forest_name}'").drop("model_name")
    )
    assert pipeline_scores.columns == [*trials.columns, "p"]
    assert pipeline_scores.collect() == direct_scores.collect()


def test_mean_filler_imputes_mean_of_finite_values_or_zero(spark):
    rows = [
        (1.0, None, 0.1),
        (math.inf, None, 0.1),
        (4.0, None, 0.1),
        (math.nan, None, None),
    ]
    df = create_local_df(spark, rows, "x double, empty int, flat double")
    imputed_df = MeanFiller(inputCols=df.columns).fit(df).transform(df)
    assert imputed_df.collect() == [
        (1, 0, 0.1, 1),
        (2.5, 0, 0.1, 2),
        (4, 0, 0.1, 1),
        (2.5, 0, 0.1, 3),
    ]
