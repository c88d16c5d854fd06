"""Tests for model training and selection on packed blocks."""

import pytest

from rationlens.plans.training import train_and_select_models
from tests.by_hand import rmse, score_panel


def test_large_training_writes_all_reports_and_selected_models_beat_baselines(
    spark, odd_data, tmp_path, as_if_large
):
    metrics = train_and_select_models(spark, odd_data, output=str(tmp_path)).collect()
    best_metrics = {row.task: row.metric for row in metrics if row.chosen}
    reports = score_panel(odd_data)
    forecast = spark.read.parquet(f"{tmp_path}/forecast").toPandas()
    assert (
        spark.read.parquet(f"{tmp_path}/clustered").count() == len(reports)
        and best_metrics["cluster"] > 0
    )
    assert best_metrics["forecast"] == pytest.approx(
        rmse(forecast.prediction, forecast.offtake)
    )
    assert best_metrics["forecast"] < rmse(
        reports.query("month <= 80").offtake.mean(), forecast.offtake
    )
