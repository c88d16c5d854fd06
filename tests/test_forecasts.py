"""Test forecast accuracy on holdout months and verify predictions against the saved models."""

from itertools import product

import numpy as np
import pytest
from pandas.testing import assert_frame_equal
from pyspark.ml.regression import GBTRegressor

from rationlens.domain import PREDICTOR_COLUMNS, SERIES_KEY
from rationlens.models.forecasting import BOOSTED_TREES, TREES, fit_forecasters
from rationlens.models.store import load_forecaster
from rationlens.models.vectors import with_vector
from rationlens.plans import forecasts
from rationlens.plans.inputs_sql import LATEST_REPORTS_CTE, usable_cte
from rationlens.sources.tables import create_small_df
from tests.building import (
    write_data_dir,
    numbered,
    make_panel_df,
    make_report,
    make_baseline_reports,
)
from tests.by_hand import (
    index_by_record_id,
    query,
    rmse,
    score_panel,
    predict_with_trees,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import make_edge_case_reports

parametrize_forecasters = pytest.mark.parametrize(
    "job", [forecasts.fit_boosted_forecast, forecasts.fit_forest_forecast]
)


@parametrize_forecasters
def test_saved_forecaster_beats_mean_baseline(spark, medium_data, tmp_path, job):
    forecast = index_by_record_id(job(spark, medium_data, models=str(tmp_path)))
    reports = score_panel(medium_data)
    training = reports.query("month <= 80")
    holdout = reports.query("month > 80")
    expected = holdout.assign(
        prediction=predict_with_trees(load_forecaster(spark, str(tmp_path)), holdout)
    )
    assert_frame_equal(
        forecast, expected[forecast.columns], check_dtype=False, rtol=1e-9
    )
    assert rmse(forecast.prediction, holdout.offtake) <= 0.9 * rmse(
        training.offtake.mean(), holdout.offtake
    )


def test_boosting_on_binned_grid_matches_mllib_on_raw_reports(spark):
    rng = np.random.default_rng(2)
    cells = list(product((1, 2, 3), (100, 900), (90.0, 110.0), (0.0, 200.0)))
    rows = [
        (*cell, cell[0] * cell[1] + cell[3] * rng.random())
        for cell in cells
        for _ in range(rng.integers(1, 9))
    ]
    reports_df = create_small_df(
        spark,
        rows,
        "month int, hh_count int, price_index double, rainfall double, offtake double",
    )
    features_df = with_vector(reports_df, PREDICTOR_COLUMNS).coalesce(1)
    mllib_df = (
        GBTRegressor(labelCol="offtake", predictionCol="plain", maxIter=TREES)
        .fit(features_df)
        .transform(features_df)
    )
    predictions = (
        fit_forecasters(reports_df, [BOOSTED_TREES])
        .models[BOOSTED_TREES]
        .predict(mllib_df)
        .collect()
    )
    assert [row.prediction for row in predictions] == pytest.approx(
        [row.plain for row in predictions]
    )


def test_forest_bootstrap_includes_heavily_duplicated_report_in_every_tree(
    spark, tmp_path
):
    duplicate_report = make_report(month=40, hh_count=50_000, offtake=100.0)
    reports = [
        *make_baseline_reports(range(1, 81), districts=10),
        *[duplicate_report] * 800,
        {**duplicate_report, "month": 81},
    ]
    forecasts.fit_forest_forecast(
        spark,
        write_data_dir(tmp_path, monthly_panel=numbered(reports)),
        models=str(tmp_path),
    )
    result = (
        load_forecaster(spark, str(tmp_path))
        .predict(make_panel_df(spark, [duplicate_report]))
        .first()
    )
    assert result.prediction == pytest.approx(100, abs=0.5)


def test_holdout_reports_do_not_leak_into_model(spark, odd_data, tmp_path):
    doubled_reports = [
        {**report, "offtake": 18.0} if report["month"] == 81 else report
        for report in make_edge_case_reports()
    ]
    data_dirs = {
        "given": odd_data,
        "doubled": write_data_dir(
            tmp_path / "data", monthly_panel=reversed(doubled_reports)
        ),
    }
    reports, predictions = score_panel(odd_data), []
    for name, data_dir in data_dirs.items():
        forecasts.fit_forest_forecast(spark, data_dir, models=str(tmp_path / name))
        predictions.append(
            predict_with_trees(load_forecaster(spark, str(tmp_path / name)), reports)
        )
    training_labels = reports.query("month <= 80").offtake
    assert np.allclose(*predictions)
    assert (
        training_labels.min() <= predictions[0].min()
        and predictions[0].max() <= training_labels.max()
    )


@parametrize_forecasters
def test_forecast_requires_at_least_one_training_report(spark, tmp_path, job):
    data_dir = write_data_dir(
        tmp_path,
        monthly_panel=numbered(
            [make_report(month=80), make_report(month=81, offtake=1.0)]
        ),
    )
    assert [row.prediction for row in job(spark, data_dir).collect()] == pytest.approx(
        [9.0]
    )
    assert job(spark, data_dir, cutoff=79).isEmpty()


def test_backtest_evaluates_each_cutoff_on_following_year(spark, odd_data):
    trials = forecasts.rolling_origin_backtest(
        spark, odd_data, cutoffs=(-50, 74, 84, 400)
    ).collect()
    reports = score_panel(odd_data)
    assert [trial.cutoff for trial in trials] == [74, 74, 84, 84]
    for trial in trials:
        training = reports[reports.month <= trial.cutoff]
        holdout = reports[reports.month.between(trial.cutoff + 1, trial.cutoff + 12)]
        assert (trial.train_rows, trial.test_rows) == (len(training), len(holdout))
        assert trial.baseline_rmse == pytest.approx(
            rmse(training.offtake.mean(), holdout.offtake)
        )
        assert trial.chosen == (
            trial.rmse
            == min(other.rmse for other in trials if other.cutoff == trial.cutoff)
        )


def test_both_forecasters_beat_mean_baseline_at_every_cutoff(spark, medium_data):
    trials = forecasts.rolling_origin_backtest(spark, medium_data).collect()
    assert len(trials) == 8 and all(
        trial.rmse < trial.baseline_rmse for trial in trials
    )


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_next_year_forecast_covers_every_active_series(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    forecast = forecasts.forecast_next_year(
        spark, data_dir, models=str(tmp_path)
    ).toPandas()
    usable_reports = query(
        f"WITH {LATEST_REPORTS_CTE}, {usable_cte('standing')} SELECT * FROM usable ORDER BY month",
        data_dir,
    )
    last_month = int(usable_reports.month.max())
    expected = [
        (
            *series_key,
            month,
            int(group.hh_count.iloc[-1]),
            *group[["price_index", "rainfall", "offtake"]].mean(),
        )
        for series_key, group in usable_reports[
            usable_reports.month > last_month - 12
        ].groupby(list(SERIES_KEY))
        for month in range(last_month + 1, last_month + 13)
    ]
    assert_same_rows(
        forecast.drop(columns="prediction").itertuples(index=False), expected
    )
    assert np.allclose(
        forecast.prediction,
        predict_with_trees(load_forecaster(spark, str(tmp_path)), forecast),
    )
    assert (
        forecast.prediction - forecast.recent_offtake
    ).abs().sum() <= 0.35 * forecast.recent_offtake.sum()


def test_large_panel_next_year_forecast_is_close_to_recent_offtake(
    spark, medium_data, as_if_large
):
    forecast = forecasts.forecast_next_year(spark, medium_data).toPandas()
    assert (
        0
        < (forecast.prediction - forecast.recent_offtake).abs().sum()
        <= 0.35 * forecast.recent_offtake.sum()
    )
