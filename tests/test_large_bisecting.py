"""Test bisecting k-means on packed blocks."""

import pytest

from rationlens.models.bisecting import fit_bisecting
from rationlens.models.blocks import packed_points
from rationlens.models.vectors import with_vector
from rationlens.plans.end_to_end import run_end_to_end
from tests.by_hand import score_panel


@pytest.mark.parametrize(
    "groups, clusters, centers",
    [(1, 6, [1]), (4, 6, [1, 10, 100, 1000]), (4, 3, [5.5, 100, 1000])],
)
def test_bisecting_stops_at_k_or_when_no_cluster_is_divisible(
    spark, groups, clusters, centers
):
    df = spark.range(0, 400, 1, 2).selectExpr(
        "id AS record_id", f"pow(10, id % {groups}) AS x"
    )
    with packed_points(df, 400, ["x"], 1) as blocks:
        model = fit_bisecting(blocks, 1, clusters, 8, 1)
    cluster_means = (
        model.transform(with_vector(df, ["x"])).groupBy("cluster").avg("x").collect()
    )
    assert [center for (center,) in model.clusterCenters()] == pytest.approx(centers)
    assert [mean for _, mean in sorted(cluster_means)] == pytest.approx(centers)


def test_large_run_fits_all_models_on_full_training_data(
    spark, small_data, tmp_path, as_if_large
):
    overall = (
        run_end_to_end(spark, small_data, root=str(tmp_path))
        .where("selection = 'All'")
        .first()
    )
    reports = score_panel(small_data)
    metrics = spark.read.parquet(f"{tmp_path}/metrics").collect()
    expected = {"cluster": len(reports), "forecast": len(reports.query("month <= 80"))}
    assert len(metrics) == 4 and all(
        row.fit_rows == expected[row.task] and row.metric > 0 for row in metrics
    )
    assert (
        overall.records == len(reports)
        and 0.04 <= overall.anomalies / overall.records <= 0.06
    )
