"""Test that models in native MLlib format give the same results in rationlens and MLlib."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pandas.testing import assert_frame_equal
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import (
    BisectingKMeans,
    BisectingKMeansModel,
    KMeans,
    KMeansModel,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

from rationlens.domain import FEATURE_COLUMNS, PREDICTOR_COLUMNS
from rationlens.models.importing import import_forecaster, import_scaling
from rationlens.models.store import ModelUnavailableError
from rationlens.plans.detectors import fit_bisecting_detector
from rationlens.plans.exchange import export_native_models, import_mllib_models
from rationlens.plans.forecasts import fit_forest_forecast
from rationlens.plans.inputs import load_usable_reports
from rationlens.plans.scoring import score_with_saved_models
from rationlens.sources.tables import table_path
from tests.by_hand import index_by_record_id
from tests.comparing import assert_same_rows

OUTPUT_COLUMNS = ["record_id", "cluster", "anomaly_score", "prediction"]


def score_with_mllib(
    spark, data_dir: str, model_dir: str, clusterer_cls: type, regressor_cls: type
) -> list[tuple]:
    clusterer = clusterer_cls.load(f"{model_dir}/kmeans_model")
    forecaster = regressor_cls.load(f"{model_dir}/gbt_model")
    scaled_df = PipelineModel.load(f"{model_dir}/preprocessing_pipeline").transform(
        load_usable_reports(spark, data_dir)
    )
    clustered_df = clusterer.transform(scaled_df).withColumnRenamed(
        "prediction", "cluster"
    )
    assembled_df = VectorAssembler(
        inputCols=list(PREDICTOR_COLUMNS), outputCol="forecast_features"
    ).transform(clustered_df)
    centers = clusterer.clusterCenters()
    return [
        (
            row.record_id,
            row.cluster,
            math.dist(row.features.toArray(), centers[row.cluster]),
            row.prediction,
        )
        for row in forecaster.transform(assembled_df).collect()
    ]


def unpack(data_dir: str, output_dir: Path, leaving_out: str = "nothing") -> None:
    for file in pd.read_parquet(table_path(data_dir, "model_files")).itertuples():
        if leaving_out not in file.path:
            (output_dir / file.path).parent.mkdir(parents=True, exist_ok=True)
            (output_dir / file.path).write_bytes(file.content)


@pytest.mark.parametrize(
    "clustering, regression, size",
    [
        (KMeans, GBTRegressor, "maxIter"),
        (BisectingKMeans, RandomForestRegressor, "numTrees"),
    ],
)
def test_imported_model_scores_match_mllib(
    spark, odd_data, tmp_path, clustering, regression, size
):
    reports_df = load_usable_reports(spark, odd_data)
    stages = [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled"),
    ]
    preprocessing = Pipeline(stages=stages).fit(reports_df)
    assembler = VectorAssembler(
        inputCols=list(PREDICTOR_COLUMNS), outputCol="predictors"
    )
    features_df = assembler.transform(preprocessing.transform(reports_df))
    clusterer = clustering(
        k=3, maxIter=2, featuresCol="scaled", predictionCol="group", seed=1
    ).fit(features_df)
    forecaster = regression(
        featuresCol="predictors", labelCol="offtake", seed=1, **{size: 3}
    ).fit(features_df)
    fitted_models = {
        "preprocessing_pipeline": preprocessing,
        "kmeans_model": clusterer,
        "gbt_model": forecaster,
    }
    paths = {name: f"{tmp_path}/mllib/{name}" for name in fitted_models}
    for name, model in fitted_models.items():
        model.save(paths[name])

    imported_df = import_mllib_models(
        spark, odd_data, model_set=f"{tmp_path}/mllib", models=f"{tmp_path}/models"
    )
    actual = index_by_record_id(
        score_with_saved_models(spark, odd_data, models=f"{tmp_path}/models/mllib")
    )
    assert_frame_equal(index_by_record_id(imported_df.drop("model_set")), actual)
    expected = sorted(
        forecaster.transform(clusterer.transform(features_df)).collect(),
        key=lambda row: row.record_id,
    )
    centers = clusterer.clusterCenters()
    assert list(actual.cluster) == [row.group for row in expected]
    assert np.allclose(actual.prediction, [row.prediction for row in expected])
    assert np.allclose(
        actual.anomaly_score**2,
        [row.scaled.squared_distance(centers[row.group]) for row in expected],
    )
    with pytest.raises(ModelUnavailableError, match="not a GBTRegressionModel"):
        import_forecaster(spark, paths["kmeans_model"])
    with pytest.raises(ModelUnavailableError, match="no MLlib model"):
        import_scaling(spark, f"{tmp_path}/nowhere")


def test_imports_every_model_set_with_its_own_anomaly_threshold(
    spark, small_data, tmp_path
):
    results_df = import_mllib_models(spark, small_data)
    unpack(small_data, tmp_path)
    classes_by_model_set = {
        "spring": (KMeansModel, GBTRegressionModel),
        "autumn": (BisectingKMeansModel, RandomForestRegressionModel),
    }
    for name, classes in classes_by_model_set.items():
        model_set_df = results_df.where(results_df.model_set == name)
        assert_same_rows(
            model_set_df.select(OUTPUT_COLUMNS),
            score_with_mllib(spark, small_data, f"{tmp_path}/{name}", *classes),
        )
        flags = index_by_record_id(model_set_df).sort_values("anomaly_score").is_anomaly
        assert flags.is_monotonic_increasing and 0.04 <= flags.mean() <= 0.06


def test_import_rejects_incomplete_model(spark, small_data, tmp_path):
    unpack(small_data, tmp_path, leaving_out="gbt_model/data")
    with pytest.raises(ModelUnavailableError, match="unfinished"):
        import_mllib_models(spark, small_data, model_set=f"{tmp_path}/spring")


def test_exports_of_all_model_types_overwrite_destination_and_load_in_mllib(
    spark, odd_data, tmp_path
):
    trained_dir = f"{tmp_path}/trained"
    destination = (tmp_path / "exported").as_uri()
    fit_bisecting_detector(spark, odd_data, models=trained_dir)
    fit_forest_forecast(spark, odd_data, models=trained_dir)
    default_case = None, (KMeansModel, GBTRegressionModel)
    for model_dir, classes in (
        default_case,
        (trained_dir, (BisectingKMeansModel, RandomForestRegressionModel)),
        default_case,
    ):
        exported_df = export_native_models(
            spark, odd_data, destination=destination, models=model_dir
        )
        current_df = exported_df.where("model_name = 'current'").select(OUTPUT_COLUMNS)
        assert_same_rows(
            current_df,
            score_with_mllib(spark, odd_data, f"{destination}/current", *classes),
        )
        scored_df = score_with_saved_models(spark, odd_data, models=model_dir).select(
            OUTPUT_COLUMNS
        )
        assert_same_rows(current_df.drop("cluster"), scored_df.drop("cluster"))
    candidate_rows = score_with_mllib(
        spark,
        odd_data,
        f"{destination}/candidate",
        KMeansModel,
        RandomForestRegressionModel,
    )
    assert_same_rows(
        exported_df.where("model_name = 'candidate'").select(OUTPUT_COLUMNS),
        candidate_rows,
    )
