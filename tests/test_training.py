"""Tests for model training and the model store."""

import numpy as np
import pytest
from pandas.testing import assert_frame_equal

from rationlens.models.forecasting import constant_forecaster
from rationlens.models.scaling import summarize_features
from rationlens.models.store import (
    ModelUnavailableError,
    load_clusterer,
    load_model,
    save_model,
    write_model_folder,
)
from rationlens.plans import training
from rationlens.plans.evaluation import compare_saved_forecasters
from rationlens.plans.inputs import load_served_models
from rationlens.plans.panel import training_sample
from rationlens.plans.scoring import score_with_saved_models
from rationlens.sources.tables import create_small_df
from tests import by_hand
from tests.building import write_data_dir, make_baseline_reports
from tests.by_hand import index_by_record_id, rmse, score_panel, standardize_features


@pytest.fixture(scope="module")
def trained(spark, odd_data, tmp_path_factory) -> tuple[str, list]:
    """Run training and return the output directory (tables and models) and the metrics."""
    run_dir = str(tmp_path_factory.mktemp("trained"))
    return (
        run_dir,
        training.train_and_select_models(
            spark, odd_data, output=run_dir, models=run_dir
        ).collect(),
    )


def test_saves_best_clusterer_and_forecaster(spark, trained):
    run_dir, metrics = trained
    assert [row.candidate for row in metrics] == [
        "kmeans",
        "bisecting_kmeans",
        "boosted_trees",
        "random_forest",
    ]
    best_rows = [
        max(metrics[:2], key=lambda row: row.metric),
        min(metrics[2:], key=lambda row: row.metric),
    ]
    assert [row for row in metrics if row.chosen] == best_rows
    assert [model.kind for model in load_served_models(spark, run_dir)] == [
        row.candidate for row in best_rows
    ]


def test_selected_model_metrics_can_be_recomputed_from_output_tables(
    spark, odd_data, trained
):
    run_dir, metrics = trained
    clusterer, forecaster = [row for row in metrics if row.chosen]
    usable = score_panel(odd_data)
    clustered, forecast = (
        index_by_record_id(spark.read.parquet(f"{run_dir}/{name}"))
        for name in ("clustered", "forecast")
    )

    assert list(clustered.index) == list(
        usable.index
    ) and clusterer.fit_rows == clusterer.eval_rows == len(usable)
    assert np.allclose(clustered.leakage_ratio, usable.leakage_pct / 100)
    assert np.allclose(clustered.demand_pressure, usable.offtake / usable.hh_count)
    assert (
        0
        < clusterer.metric
        == pytest.approx(
            by_hand.silhouette(
                standardize_features(usable), clustered.cluster.to_numpy()
            )
        )
    )

    train_split = usable.query("month <= 80")
    assert (forecaster.fit_rows, forecaster.eval_rows) == (
        len(train_split),
        len(usable) - len(train_split),
    )
    assert forecaster.metric == pytest.approx(
        rmse(forecast.prediction, forecast.offtake)
    )
    assert forecaster.metric < rmse(train_split.offtake.mean(), forecast.offtake)


def test_scoring_ignores_columns_from_previous_run(spark, odd_data, trained, tmp_path):
    run_dir, _ = trained
    stale_columns = [
        "-1 AS prediction",
        "array(1D) AS features",
        "-1D AS anomaly_score",
        "7 AS is_anomaly",
    ]
    spark.read.parquet(f"{run_dir}/clustered").selectExpr(
        "*", *stale_columns
    ).write.parquet(f"{tmp_path}/reports")
    rescored_df = score_with_saved_models(
        spark, odd_data, reports=f"{tmp_path}/reports", models=run_dir
    )
    assert_frame_equal(
        index_by_record_id(rescored_df),
        index_by_record_id(score_with_saved_models(spark, odd_data, models=run_dir)),
    )


def test_trained_model_can_be_evaluated_as_candidate(spark, odd_data, trained):
    run_dir, metrics = trained
    candidate = (
        compare_saved_forecasters(spark, odd_data, candidate=run_dir)
        .where("model_name = 'candidate'")
        .first()
    )
    assert candidate.rmse == pytest.approx(min(row.metric for row in metrics[2:]))


def test_training_on_sample_uses_full_evaluation_set(spark, odd_data, trained):
    sample = index_by_record_id(training_sample(spark, odd_data))
    metrics = training.train_on_sample(spark, odd_data).collect()
    assert [row.fit_rows for row in metrics] == [len(sample)] * 2 + [
        (sample.month <= 80).sum()
    ] * 2
    assert [row.eval_rows for row in metrics] == [row.eval_rows for row in trained[1]]


def test_training_on_empty_input_raises_and_preserves_saved_models(
    spark, empty_data, trained
):
    run_dir, _ = trained
    with pytest.raises(training.EmptyTrainingSetError):
        training.train_and_select_models(
            spark, empty_data, output=run_dir, models=run_dir
        )
    assert load_served_models(spark, run_dir)


def test_round_trip_preserves_every_model_kind(spark, odd_data):
    rows = training.model_store_roundtrip(spark, odd_data).collect()
    assert [row.candidate for row in rows] == [
        "kmeans",
        "bisecting_kmeans",
        "boosted_trees",
        "random_forest",
    ]
    for row in rows:
        assert (row.loaded_kind, row.records, row.changed_rows) == (
            row.candidate,
            len(score_panel(odd_data)),
            0,
        )
        assert 0 < row.mean_before == pytest.approx(row.mean_after)


def test_round_trip_raises_when_forecaster_training_set_is_empty(spark, tmp_path):
    with pytest.raises(training.EmptyTrainingSetError):
        training.model_store_roundtrip(
            spark,
            write_data_dir(
                tmp_path, monthly_panel=make_baseline_reports(range(81, 90))
            ),
        )


def test_feature_scaling_does_not_overflow_on_extreme_value(spark):
    df = create_small_df(spark, [(1.0,), (2.0,), (3.0,), (1e200,)], "rainfall double")
    assert summarize_features(df, ["rainfall"]).scaling.divisors == {
        "rainfall": pytest.approx(5e199)
    }


def test_save_overwrites_model_of_different_kind(spark, odd_data, tmp_path):
    path = f"{tmp_path}/clusterer"
    for model in load_served_models(spark, odd_data):
        save_model(spark, model, path)
        assert load_model(spark, path) == model
    with pytest.raises(ModelUnavailableError, match="is no clusterer"):
        load_clusterer(spark, str(tmp_path))


def test_load_rejects_missing_or_partially_saved_model(spark, tmp_path):
    class UnwritableModel:
        def write(self):
            raise OSError("The disk is full.")

    with pytest.raises(ModelUnavailableError, match="There is no model"):
        load_model(spark, str(tmp_path))
    save_model(spark, constant_forecaster(1.0), str(tmp_path))
    with pytest.raises(OSError):
        write_model_folder(
            spark, str(tmp_path), {"kind": "bisecting_kmeans"}, splits=UnwritableModel()
        )
    with pytest.raises(ModelUnavailableError, match="not saved completely"):
        load_model(spark, str(tmp_path))
