"""Test k-means on packed blocks."""

import numpy as np
import pytest

from rationlens.models import kmeans
from rationlens.models.blocks import packed_points
from rationlens.models.store import load_clusterer
from rationlens.plans.detectors import choose_cluster_count
from tests.by_hand import pairwise_distances, score_panel, standardize_features


def test_lloyd_iterations_match_numpy_reference(spark):
    df = spark.range(0, 25_000, 1, 2).selectExpr(
        "id AS record_id", "sin(id) AS x", "1e8 + cos(id * 7) AS y"
    )
    points = df.toPandas()[["x", "y"]].to_numpy()
    initial_centers = {2: points[:2], 5: np.vstack([points[:4], [-50.0, 1e8]])}
    with packed_points(df, len(points), ["x", "y"], 1) as blocks:
        fitted_centers = kmeans.run_lloyd_iterations(blocks, initial_centers, 3)
    for k, centers in initial_centers.items():
        for _ in range(3):
            assignments = pairwise_distances(points, centers).argmin(axis=1)
            centers = [
                (
                    points[assignments == i].mean(axis=0)
                    if i in assignments
                    else centers[i]
                )
                for i in range(k)
            ]
        assert np.allclose(fitted_centers[k], centers, rtol=0, atol=1e-5)


def test_initial_centers_include_outlier_and_have_no_duplicates(spark):
    df = spark.range(30_000).selectExpr(
        "id AS record_id", "if(id = 29999, 900D, 1D) AS x"
    )
    with packed_points(df, 30_000, ["x"], 1) as blocks:
        assert sorted(kmeans.initialize_centers(blocks, [4], 1)[4].tolist()) == [
            [1.0],
            [900.0],
        ]


def test_all_cluster_counts_share_data_passes(
    spark, small_data, tmp_path, monkeypatch, as_if_large
):
    passes, original_summed = [], kmeans.summed
    monkeypatch.setattr(
        kmeans, "summed", lambda *args: passes.append(1) or original_summed(*args)
    )
    metrics = choose_cluster_count(spark, small_data, models=str(tmp_path)).collect()
    (chosen,) = [row for row in metrics if row.chosen]
    points = standardize_features(score_panel(small_data))
    saved_model = load_clusterer(spark, str(tmp_path))
    assert chosen.cost == pytest.approx(
        (
            pairwise_distances(points, saved_model.centers.values()).min(axis=1) ** 2
        ).sum()
    )
    assert metrics[-1].cost < metrics[0].cost < metrics[0].total_cost
    assert len(saved_model.centers) == chosen.k and len(passes) <= 1 + 8
