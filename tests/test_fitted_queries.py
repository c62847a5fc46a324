"""Check linear and logistic regression queries against dense reference fits on the full table."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from rowcast.plans.gym import repetitions
from rowcast.plans.houses import pricing, screening
from rowcast.plans.subscribers import inactivity, usage
from rowcast.sources.tables import read_table
from rowcast.streaming.jobs import stream_usage_refit
from tests import brute_force as brute
from tests.compare import assert_same_rows, sql_to_pandas

HOUSE_GRID = [
    (reg, l1_ratio) for reg in (0.01, 0.1, 0.5) for l1_ratio in (0.0, 0.5, 1.0)
]
VIEW_GRID = [
    (reg, l1_ratio)
    for reg in (0.01, 0.1, 0.3, 0.5, 0.7, 1.0)
    for l1_ratio in (0.0, 0.5, 1.0)
]


def gym_design(pdf, train):
    return brute.one_hot(pdf, train, brute.GYM_NUMBERS, brute.GYM_CATEGORIES)


def house_design(pdf, train):
    return brute.one_hot(
        pdf, train, brute.HOUSE_NUMERIC_FEATURES, brute.HOUSE_CATEGORICAL_FEATURES
    )


def view_design(pdf, train):
    return brute.one_hot(
        pdf, train, brute.VIEW_NUMERIC_FEATURES, brute.VIEW_CATEGORICAL_FEATURES
    )


def join_to_inputs(
    result_df: DataFrame, input_pdf: pd.DataFrame, key: str
) -> pd.DataFrame:
    """Join results to inputs, checking for one result per row and identical results per key."""
    result_pdf = pd.DataFrame(result_df.collect(), columns=result_df.columns)
    assert sorted(result_pdf[key]) == sorted(input_pdf[key])
    return input_pdf.drop(columns="label").merge(
        result_pdf.drop_duplicates(), on=key, validate="m:1"
    )


def test_gym_fit_matches_ordinary_least_squares(spark, data_dir):
    pdf = brute.read_gym_rows(data_dir)
    x = gym_design(pdf, pdf)
    weights = brute.least_squares(x, pdf.label)

    coefficients = repetitions.gym_ols_coefficients(spark, data_dir).collect()
    assert_same_rows(coefficients, zip(x.columns, weights.tolist()), 1e-8)
    fitted = repetitions.gym_repetition_regression(spark, data_dir).collect()
    assert_same_rows(
        fitted, zip(pdf.competitor_id, pdf.label.astype(int), x @ weights), 1e-8
    )


def test_gym_cross_validation_excludes_test_fold_from_training(spark, data_dir):
    pdf = brute.read_gym_rows(data_dir)
    folds = brute.hash_buckets(pdf.competitor_id, 42) % 5
    expected = []
    for fold in range(5):
        train = pdf[folds != fold]
        test = pdf[folds == fold]
        weights = brute.least_squares(gym_design(train, train), train.label)
        metrics = brute.rmse_and_r2(test.label, gym_design(test, train) @ weights)
        expected.append((fold, len(test), *metrics))
    assert_same_rows(
        repetitions.gym_cross_validation(spark, data_dir).collect(), expected
    )


def test_house_ridge_coefficients(spark, data_dir):
    pdf = brute.read_house_rows(data_dir)
    x = house_design(pdf, pdf)
    expected = zip(x.columns, brute.ridge(x, pdf.label, 0.1).tolist())
    assert_same_rows(
        pricing.house_ridge_coefficients(spark, data_dir).collect(), expected, 1e-7
    )


def test_imputation_pipeline_fits_on_train_only_and_scores_all_sales(spark, data_dir):
    pdf = brute.read_all_house_rows(data_dir)
    splits = np.where(brute.hash_buckets(pdf.sale_id, 42) < 8000, "train", "holdout")
    splits = np.where(np.isfinite(pdf.label), splits, "unpriced")
    features = pdf[brute.HOUSE_NUMERIC_FEATURES].astype(float)
    is_train = splits == "train"
    features = features.where(np.isfinite(features))
    pdf[brute.HOUSE_NUMERIC_FEATURES] = features.fillna(features[is_train].mean())
    x = house_design(pdf, pdf[is_train])
    predictions = x @ brute.ridge(x[is_train], pdf.label[is_train], 0.1)
    expected = zip(
        pdf.sale_id, splits.tolist(), features.isna().sum(axis=1), predictions
    )
    assert_same_rows(
        pricing.house_imputed_price_chain(spark, data_dir).collect(), expected, 1e-7
    )


def test_house_coefficient_significance(spark, data_dir):
    features = list(screening.CANDIDATES)
    pdf = brute.complete(
        sql_to_pandas(data_dir, "FROM house_sales"), ["price", *features]
    )
    x = brute.one_hot(pdf, pdf, features)
    x_pinv = np.linalg.pinv(x / x.abs().max()) / x.abs().max().to_numpy()[:, None]
    weights = x_pinv @ pdf.price
    variance = ((pdf.price - x @ weights) ** 2).sum() / (len(x) - 11)
    expected = []
    for term, weight, pinv_row in zip(x.columns, weights.tolist(), x_pinv):
        x_other = x.drop(columns=term)
        std_error = float(variance * pinv_row @ pinv_row) ** 0.5
        r2 = brute.rmse_and_r2(
            x[term], x_other @ brute.least_squares(x_other, x[term])
        )[1]
        expected.append(
            (term, len(x), weight, std_error, weight / std_error, r2 and 1 / (1 - r2))
        )
    result_df = screening.house_coefficient_significance(spark, data_dir)
    assert_same_rows(result_df.collect(), expected, 1e-7)


def test_house_holdout_metrics(spark, data_dir):
    pdf = brute.read_house_rows(data_dir)
    is_train = brute.hash_buckets(pdf.sale_id, 42) < 8000
    x = house_design(pdf, pdf[is_train])
    predictions = x @ brute.ridge(x[is_train], pdf.label[is_train], 0.01)
    expected = []
    for split_name, mask in (("train", is_train), ("holdout", ~is_train)):
        rmse, r2 = brute.rmse_and_r2(pdf.label[mask], predictions[mask])
        expected.append((split_name, int(mask.sum()), rmse**2, rmse, r2))
    assert_same_rows(
        pricing.house_holdout_metrics(spark, data_dir).collect(), expected, 1e-8
    )


def test_house_models_by_zipcode(spark, data_dir):
    features = ["sqft_living", "bedrooms", "bathrooms"]
    pdf = brute.complete(
        sql_to_pandas(data_dir, "FROM house_sales"), ["zipcode", "price", *features]
    )
    expected = []
    for zipcode, sales in pdf.groupby("zipcode"):
        x = brute.one_hot(sales, sales, features)
        weights = brute.least_squares(x, sales.price) if len(sales) >= 10 else None
        fit_summary = [None] * 6
        if weights is not None:
            fit_summary = [
                *weights.tolist(),
                *brute.rmse_and_r2(sales.price, x @ weights),
            ]
        expected.append((int(zipcode), len(sales), *fit_summary))
    assert_same_rows(
        pricing.house_models_by_zipcode(spark, data_dir).collect(), expected, 1e-7
    )


def test_house_feature_selection(spark, data_dir):
    features = sorted(screening.CANDIDATES)
    sales = sql_to_pandas(
        data_dir, f"SELECT price, {', '.join(features)} FROM house_sales"
    ).astype(float)
    corr = sales.where(np.isfinite(sales), 0).corr()
    selected, expected = [], []
    for rank, name in enumerate(
        sorted(features, key=lambda name: -abs(corr.price[name])), start=1
    ):
        collinear = [other for other in selected if abs(corr[name][other]) >= 0.8]
        if abs(corr.price[name]) < 0.1:
            outcome = ("weak", None)
        elif collinear:
            outcome = ("redundant", collinear[0])
        else:
            outcome = ("kept", None)
            selected.append(name)
        expected.append((name, float(corr.price[name]), rank, *outcome))
    assert_same_rows(
        screening.house_feature_selection(spark, data_dir).collect(), expected
    )


def test_house_forward_selection(spark, data_dir):
    query = "SELECT * EXCLUDE (sale_id, house_id, sale_date, zipcode) FROM house_sales"
    sales = sql_to_pandas(data_dir, query)
    pdf = brute.complete(sales, sales.columns)

    def compute_r2(features):
        x = brute.one_hot(pdf, pdf, features)
        return brute.rmse_and_r2(pdf.price, x @ np.linalg.lstsq(x, pdf.price)[0])[1]

    selected, expected = [], []
    while remaining := sorted(set(pdf.columns) - {"price", *selected}):
        best = max(remaining, key=lambda name: compute_r2([*selected, name]))
        if compute_r2([*selected, best]) - compute_r2(selected) < 0.001:
            break
        selected.append(best)
        expected.append((len(selected), best, compute_r2(selected)))
    assert_same_rows(
        screening.house_forward_selection(spark, data_dir).collect(), expected
    )


def test_price_job_minimizes_training_objective_and_reports_metrics(spark, data_dir):
    job = pricing.fit_prices(read_table(spark, data_dir, "house_sales"))
    pdf = join_to_inputs(job.table, brute.read_house_rows(data_dir), "sale_id")
    train = pdf[pdf.split_name == "train"]
    assert train.sale_id.nunique() / pdf.sale_id.nunique() == pytest.approx(
        0.8, abs=0.05
    )

    candidates = job.reports["candidates"].rows
    best = max(candidates, key=lambda candidate: candidate[2])
    assert [candidate[:2] for candidate in candidates] == HOUSE_GRID
    assert set(zip(pdf.reg_param, pdf.elastic_net_param)) == {best[:2]}
    assert_same_rows(pricing.house_best_settings(spark, data_dir).collect(), [best[:3]])

    x = house_design(pdf, train)
    x_train = house_design(train, train)
    coefficients = pd.Series(dict(job.reports["coefficients"].rows))
    weights = coefficients[x.columns].to_numpy()
    assert len(coefficients) == len(weights)
    assert pdf.prediction.to_numpy() == pytest.approx((x @ weights).to_numpy())
    optimal_weights = brute.elastic_net(x_train, train.price, *best[:2])
    assert brute.objective(x_train, train.price, weights, *best[:2]) == pytest.approx(
        brute.objective(x_train, train.price, optimal_weights, *best[:2]), rel=1e-8
    )

    for split_name, n_rows, _, *metrics in job.reports["metrics"].rows:
        split = pdf[pdf.split_name == split_name]
        assert n_rows == len(split)
        assert metrics == pytest.approx(
            brute.rmse_and_r2(split.price, split.prediction)
        )
    n_excluded = sum(n_rows for _, n_rows in job.reports["left_out"].rows)
    assert n_excluded + len(pdf) == len(sql_to_pandas(data_dir, "FROM house_sales"))


def test_usage_path_is_optimal_for_every_penalty(spark, data_dir):
    pdf = brute.read_view_rows(data_dir)
    x = view_design(pdf, pdf)
    expected = []
    for params in VIEW_GRID:
        weights = brute.elastic_net(x, pdf.label, *params)
        loss = float(brute.objective(x, pdf.label, weights, *params))
        expected += [
            (*params, *term, loss) for term in zip(x.columns, weights.tolist())
        ]
    assert_same_rows(
        usage.usage_elastic_net_path(spark, data_dir).collect(), expected, 1e-4
    )


def test_usage_grid_search(spark, data_dir):
    pdf = brute.read_view_rows(data_dir)
    x = view_design(pdf, pdf)
    is_train = brute.hash_buckets(pdf.observation_id, 43) < 9000
    scores = {}
    for params in VIEW_GRID:
        weights = brute.elastic_net(x[is_train], pdf.label[is_train], *params)
        scores[params] = brute.rmse_and_r2(
            pdf.label[~is_train], x[~is_train] @ weights
        )[1]
    best = max(scores, key=scores.get)
    expected = [(*params, score, params == best) for params, score in scores.items()]
    assert_same_rows(usage.usage_grid_search(spark, data_dir).collect(), expected, 1e-7)

    search = usage.search_usage_penalties(read_table(spark, data_dir, "chapter_views"))
    refitted = zip(x.columns, brute.elastic_net(x, pdf.label, *best).tolist())
    assert_same_rows(search.reports["coefficients"].rows, refitted, 1e-4)


def test_saved_usage_model_forecasts_later_months(spark, data_dir, tmp_path):
    pdf = brute.read_view_rows(data_dir).dropna(subset="observation_date")
    is_train = pdf.observation_date.astype(str) < "2024-07-01"
    train, test = pdf[is_train], pdf[~is_train]
    forecasts = view_design(test, train) @ brute.ridge(
        view_design(train, train), train.label, 0.1
    )

    result_df = usage.usage_model_save_and_reload(spark, data_dir, f"{tmp_path}/model")
    expected = zip(test.observation_id, test.label.astype(int), forecasts)
    assert_same_rows(result_df.collect(), expected, 1e-8)
    terms_df = spark.read.parquet(f"{tmp_path}/model").where("feature = 'country'")
    assert sorted(term.code for term in terms_df.collect()) == list(
        range(train.country.nunique())
    )


def test_usage_backtest(spark, data_dir):
    pdf = brute.read_view_rows(data_dir).dropna(subset="observation_date")
    months = pdf.observation_date.map(lambda day: day.replace(day=1))
    x = brute.one_hot(pdf, pdf, brute.VIEW_NUMERIC_FEATURES)
    expected = []
    for month, test in pdf.groupby(months):
        is_train = months < month
        weights = brute.least_squares(x[is_train], pdf.label[is_train])
        metrics = (None, None)
        if weights is not None:
            metrics = brute.rmse_and_r2(test.label, x.loc[test.index] @ weights)
        baseline_rmse, _ = brute.rmse_and_r2(test.label, test.last_month_views)
        expected.append(
            (month, int(is_train.sum()), len(test), *metrics, baseline_rmse)
        )
    assert_same_rows(
        usage.usage_monthly_backtest(spark, data_dir).collect(), expected, 1e-8
    )


def test_streaming_usage_models_match_batch_fit_per_group(spark, data_dir):
    pdf = brute.read_view_rows(data_dir)
    groups = dict(sql_to_pandas(data_dir, "FROM country_groups").to_numpy())
    expected = []
    for group, group_pdf in pdf.groupby(
        pdf.country.map(lambda code: groups.get(code, "OTHER"))
    ):
        x = brute.one_hot(group_pdf, group_pdf, brute.VIEW_NUMERIC_FEATURES)
        terms = zip(x.columns, brute.least_squares(x, group_pdf.label).tolist())
        expected += [(group, *term, len(group_pdf)) for term in terms]
    assert_same_rows(stream_usage_refit(spark, data_dir).collect(), expected, 1e-8)


def test_usage_job_forecasts_with_refitted_best_model(spark, data_dir):
    result_df = usage.subscriber_usage_forecast(spark, data_dir)
    pdf = join_to_inputs(result_df, brute.read_view_rows(data_dir), "observation_id")
    train, holdout = (pdf[pdf.split_name == split] for split in ("train", "holdout"))
    holdout_fraction = holdout.observation_id.nunique() / pdf.observation_id.nunique()
    assert holdout_fraction == pytest.approx(0.1, abs=0.02)

    (params,) = set(zip(pdf.reg_param, pdf.elastic_net_param))
    weights = brute.elastic_net(
        view_design(train, train), train.next_month_views, *params
    )
    expected = (view_design(pdf, train) @ weights).to_numpy()
    assert pdf.prediction.to_numpy() == pytest.approx(expected, abs=1e-4)

    head_pdf = holdout.sort_values("observation_id")[
        ["observation_id", "label", "prediction"]
    ][:50]
    preview = usage.usage_holdout_preview(spark, data_dir).collect()
    assert_same_rows(preview, head_pdf.itertuples(index=False))
    assert preview == sorted(preview)
    metrics = {
        row.split_name: row[3:]
        for row in usage.usage_fit_metrics(spark, data_dir).collect()
    }
    assert metrics["train"] == pytest.approx(
        brute.rmse_and_r2(train.label, train.prediction)
    )


def test_inactivity_coefficients_are_optimal(spark, data_dir):
    pdf = brute.read_view_rows(data_dir)
    x = view_design(pdf, pdf)
    weights = brute.elastic_net(x, pdf.idle, 0.01, 0.5, logistic=True)
    loss = float(brute.objective(x, pdf.idle, weights, 0.01, 0.5, logistic=True))
    result = inactivity.inactivity_logistic_coefficients(spark, data_dir).collect()
    assert_same_rows(
        result, [(*term, loss) for term in zip(x.columns, weights.tolist())], 1e-6
    )
    assert result[0].objective == pytest.approx(loss, rel=1e-10)


def test_inactivity_grid_search_for_each_metric(spark, odd_dir):
    pdf = brute.read_view_rows(odd_dir)
    x = view_design(pdf, pdf)
    is_train = brute.hash_buckets(pdf.observation_id, 43) < 9000
    y_val = pdf.idle[~is_train]
    accuracies = {}
    r2s = {}
    aucs = {}
    for params in VIEW_GRID:
        weights = brute.elastic_net(
            x[is_train], pdf.idle[is_train], *params, logistic=True
        )
        logits = (x[~is_train] * weights).sum(axis=1)
        accuracies[params] = float(np.mean((logits > 0) == y_val))
        r2s[params] = brute.rmse_and_r2(y_val, logits > 0)[1]
        pair_diffs = np.subtract.outer(
            logits[y_val == 1].to_numpy(), logits[y_val == 0].to_numpy()
        )
        aucs[params] = float(np.mean(np.sign(pair_diffs) + 1) / 2)
    best = max(accuracies, key=accuracies.get)
    expected = [
        (*params, score, params == best) for params, score in accuracies.items()
    ]
    assert_same_rows(
        inactivity.inactivity_grid_search(spark, odd_dir).collect(), expected
    )

    comparison = inactivity.compare_tuning_metrics(
        read_table(spark, odd_dir, "chapter_views")
    )
    for row, metric_scores in zip(
        comparison.table.collect(), (accuracies, r2s, aucs), strict=True
    ):
        best_params = max(metric_scores, key=metric_scores.get)
        assert row[1:] == pytest.approx(
            (*best_params, metric_scores[best_params]), abs=1e-5
        )
        refitted = zip(
            x.columns,
            brute.elastic_net(x, pdf.idle, *best_params, logistic=True).tolist(),
        )
        assert_same_rows(
            comparison.reports[f"{row.metric}_coefficients"].rows, refitted, 1e-5
        )


def test_inactivity_job_uses_given_metric_and_matches_grid_search(spark, small_dir):
    views_df = read_table(spark, small_dir, "chapter_views")
    job = inactivity.fit_inactivity(views_df, inactivity.VALIDATION_SPLIT, metric="auc")
    search = inactivity.search_inactivity_penalties(views_df, "auc")
    assert job.report("candidates").columns[2] == "validation_auc"
    assert_same_rows(job.reports["candidates"].rows, search.table.collect())
    assert_same_rows(
        job.reports["coefficients"].rows, search.reports["coefficients"].rows
    )


def test_inactivity_job_scores_with_refitted_best_model(spark, data_dir):
    job = inactivity.fit_inactivity(read_table(spark, data_dir, "chapter_views"))
    pdf = join_to_inputs(job.table, brute.read_view_rows(data_dir), "observation_id")
    train, holdout = (pdf[pdf.split_name == split] for split in ("train", "holdout"))
    assert (pdf.label == pdf.idle).all()

    (params,) = set(zip(pdf.reg_param, pdf.elastic_net_param))
    weights = brute.elastic_net(
        view_design(train, train), train.idle, *params, logistic=True
    )
    expected = 1 / (1 + np.exp(-(view_design(pdf, train) @ weights).to_numpy()))
    assert pdf.probability.to_numpy() == pytest.approx(expected, abs=1e-6)
    assert (pdf.prediction == (pdf.probability > 0.5)).all()

    counts = holdout.groupby(["label", "prediction"]).size()
    assert job.reports["holdout_counts"].rows == [
        (*cell, n) for cell, n in counts.items()
    ]
    for (_, *metrics), split in zip(
        job.reports["metrics"].rows, (train, holdout), strict=True
    ):
        correct = split.label == split.prediction
        rates = [
            correct.mean(),
            correct[split.label == 1].mean(),
            correct[split.prediction == 1].mean(),
        ]
        assert metrics == pytest.approx([len(split), *rates])
    standalone_metrics = inactivity.inactivity_fit_metrics(spark, data_dir).collect()
    assert_same_rows(standalone_metrics, job.reports["metrics"].rows)
