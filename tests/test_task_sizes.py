"""Tests that the input size per task in a training pass stays bounded as the table grows."""

from rationlens.models.blocks import block_tasks
from rationlens.models.store import load_clusterer
from rationlens.models.vectors import training_vectors
from rationlens.plans.detectors import fit_bisecting_detector
from tests.by_hand import (
    index_by_record_id,
    sum_squared_distances,
    score_panel,
    standardize_features,
)


def test_task_count_scales_with_row_count(spark):
    df = spark.range(100).selectExpr("id AS record_id", "double(id) AS x")
    assert block_tasks(df, 200_000_000) >= 200
    with training_vectors(df, 20_000_000, ["x"]) as vectors_df:
        assert vectors_df.rdd.getNumPartitions() >= 40


def test_bisecting_detector_fits_large_input_in_blocks(
    spark, odd_data, tmp_path, as_if_large
):
    scores = index_by_record_id(
        fit_bisecting_detector(spark, odd_data, models=str(tmp_path))
    )
    assert (
        set(scores.cluster)
        == set(load_clusterer(spark, str(tmp_path)).centers)
        == set(range(6))
    )
    assert (scores.anomaly_score**2).sum() <= 0.75 * sum_squared_distances(
        standardize_features(score_panel(odd_data))
    )
