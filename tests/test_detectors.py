"""Test detector fit quality and verify scores by recomputing them from the saved models."""

import numpy as np
import pandas as pd
import pytest
from pandas.testing import assert_frame_equal

from rationlens.domain import FRAUD_TYPES
from rationlens.models.clustering import KMEANS, fit_clusterers
from rationlens.models.store import load_clusterer
from rationlens.operators.panel import get_usable_reports
from rationlens.plans import detectors
from rationlens.plans.scoring import score_with_saved_models
from tests import by_hand
from tests.building import (
    write_data_dir,
    numbered,
    make_panel_df,
    make_report,
    make_baseline_reports,
)
from tests.by_hand import (
    index_by_record_id,
    pairwise_distances,
    sum_squared_distances,
    score_panel,
    standardize_features,
    trim,
)
from tests.odd_tables import make_edge_case_reports


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_kmeans_scores_equal_distance_to_nearest_saved_center(
    spark, data_dir, tmp_path
):
    scores = index_by_record_id(
        detectors.fit_kmeans_detector(spark, data_dir, models=str(tmp_path))
    )
    usable_reports = score_panel(data_dir)
    distances = pairwise_distances(
        standardize_features(usable_reports),
        load_clusterer(spark, str(tmp_path)).centers.values(),
    )
    assert list(scores.index) == list(usable_reports.index) and distances.shape[1] == 6
    assert np.array_equal(scores.cluster, distances.argmin(axis=1))
    assert np.allclose(scores.anomaly_score, distances.min(axis=1))
    assert (scores.anomaly_score**2).sum() <= 0.7 * sum_squared_distances(
        standardize_features(usable_reports)
    )


def test_bisecting_scores_equal_distance_to_assigned_saved_center(
    spark, data_dir, tmp_path
):
    scores = index_by_record_id(
        detectors.fit_bisecting_detector(spark, data_dir, models=str(tmp_path))
    )
    points = standardize_features(score_panel(data_dir))
    distances = pairwise_distances(
        points, load_clusterer(spark, str(tmp_path)).centers.values()
    )
    assert set(scores.cluster) == set(range(6))
    assert np.allclose(
        scores.anomaly_score, distances[np.arange(len(points)), scores.cluster]
    )
    assert (scores.anomaly_score**2).sum() <= 0.75 * sum_squared_distances(points)


@pytest.mark.parametrize("copies", [0, 1, 150])
@pytest.mark.parametrize(
    "job", [detectors.fit_kmeans_detector, detectors.fit_bisecting_detector]
)
def test_identical_reports_score_zero(spark, tmp_path, job, copies):
    scores = job(
        spark,
        write_data_dir(tmp_path, monthly_panel=numbered([make_report()] * copies)),
    ).collect()
    assert [(row.cluster, row.anomaly_score) for row in scores] == [(0, 0.0)] * copies


def test_kmeans_fit_is_independent_of_row_order(spark):
    def fit_centers(reports):
        return list(
            fit_clusterers(get_usable_reports(make_panel_df(spark, reports)), [KMEANS])
            .models[KMEANS]
            .centers.values()
        )

    assert np.allclose(
        fit_centers(make_edge_case_reports()),
        fit_centers(reversed(make_edge_case_reports())),
    )


def test_chosen_cluster_count_metrics_match_saved_model(spark, odd_data, tmp_path):
    metrics_by_k = {
        row.k: row
        for row in detectors.choose_cluster_count(
            spark, odd_data, models=str(tmp_path)
        ).collect()
    }
    points = standardize_features(score_panel(odd_data))
    (chosen,) = [row for row in metrics_by_k.values() if row.chosen]
    distances = pairwise_distances(
        points, load_clusterer(spark, str(tmp_path)).centers.values()
    )
    assert sorted(metrics_by_k) == [2, 4, 6, 8, 10] and distances.shape == (
        chosen.records,
        chosen.k,
    )
    assert chosen.total_cost == pytest.approx(sum_squared_distances(points))
    assert metrics_by_k[10].cost < metrics_by_k[2].cost < chosen.total_cost
    assert chosen.cost == pytest.approx((distances.min(axis=1) ** 2).sum())
    assert chosen.silhouette == pytest.approx(
        by_hand.silhouette(points, distances.argmin(axis=1))
    )
    assert chosen.silhouette == max(row.silhouette for row in metrics_by_k.values())


def test_scoring_loads_refined_centers(spark, tmp_path):
    input_dir = write_data_dir(tmp_path, monthly_panel=make_edge_case_reports())
    cost_before = (score_panel(input_dir).anomaly_score ** 2).sum()
    cost_after = sum(
        row.cost
        for row in detectors.refine_saved_centers(
            spark, input_dir, output=input_dir
        ).collect()
    )
    assert cost_after < cost_before
    assert (
        index_by_record_id(score_with_saved_models(spark, input_dir)).anomaly_score ** 2
    ).sum() == pytest.approx(cost_after)


def test_each_large_state_is_scored_by_its_saved_detector(spark, data_dir, tmp_path):
    scores = index_by_record_id(
        detectors.fit_state_detectors(spark, data_dir, models=str(tmp_path))
    )
    saved_detectors = pd.read_parquet(tmp_path / "state_detectors").set_index("state")
    usable_reports = score_panel(data_dir)
    reports_by_state = {
        state: reports
        for state, reports in usable_reports.groupby(trim(usable_reports.state))
        if len(reports) >= 100
    }
    assert set(scores.state) == set(saved_detectors.index) == set(reports_by_state)
    for state, reports in reports_by_state.items():
        state_scores = scores[scores.state == state]
        points = standardize_features(reports)
        distances = pairwise_distances(points, saved_detectors.centers[state])
        assert list(state_scores.index) == list(reports.index)
        assert np.array_equal(state_scores.cluster, distances.argmin(axis=1))
        assert np.allclose(state_scores.anomaly_score, distances.min(axis=1))
        assert (state_scores.anomaly_score**2).sum() <= 0.75 * sum_squared_distances(
            points
        )
        assert (
            saved_detectors.threshold[state]
            == np.sort(state_scores.anomaly_score)[
                -(-95 * len(state_scores) // 100) - 1
            ]
        )
        assert np.array_equal(
            state_scores.is_anomaly,
            state_scores.anomaly_score > saved_detectors.threshold[state],
        )
    rescored = index_by_record_id(
        detectors.score_with_state_detectors(spark, data_dir, models=str(tmp_path))
    )
    assert list(rescored.index) == list(usable_reports.index)
    assert_frame_equal(
        rescored.dropna(subset="cluster")[scores.columns], scores, check_dtype=False
    )


def test_extreme_outlier_does_not_collapse_state_clusters(spark, tmp_path):
    inliers = [
        make_report(
            allocation=10 + i / 10, offtake=9 + i * 0.09, hh_count=2000 + 20 * i
        )
        for i in range(400)
    ]
    outlier = make_report(allocation=1e6, offtake=9e5, hh_count=200_000_000)
    input_dir = write_data_dir(tmp_path, monthly_panel=numbered([*inliers, outlier]))
    for job in (detectors.fit_state_detectors, detectors.fit_kmeans_detector):
        assert index_by_record_id(job(spark, input_dir)).cluster.nunique() == 6


def test_handles_state_with_fewer_distinct_reports_than_clusters(spark, tmp_path):
    reports = [make_report(state="Alike")] * 100 + [
        make_report(state="Two", rainfall=100.0 * (i % 2)) for i in range(100)
    ]
    reports += [make_report(state="Small")] * 99 + [make_report(state=None)] * 100
    scores = index_by_record_id(
        detectors.fit_state_detectors(
            spark, write_data_dir(tmp_path, monthly_panel=numbered(reports))
        )
    )
    assert scores.groupby("state").cluster.nunique().to_dict() == {"Alike": 1, "Two": 2}
    assert np.allclose(scores.anomaly_score, 0)


def test_classifier_detects_fraud_in_holdout_months(spark, small_data, tmp_path):
    predictions = index_by_record_id(
        detectors.fit_fraud_classifier(spark, small_data, models=str(tmp_path))
    )
    holdout = score_panel(small_data).query("month > 80")
    probabilities = predictions.fraud_probability
    assert (
        list(predictions.index) == list(holdout.index)
        and probabilities.between(0, 1).all()
    )
    assert (
        by_hand.auc(
            probabilities[holdout.is_fraud == 1], probabilities[holdout.is_fraud == 0]
        )
        >= 0.85
    )
    assert (predictions.likely_type == holdout.fraud_type)[
        holdout.fraud_type.isin(FRAUD_TYPES)
    ].mean() >= 0.75
    rescored = index_by_record_id(
        detectors.rate_with_fraud_classifier(spark, small_data, models=str(tmp_path))
    )
    assert_frame_equal(
        rescored.loc[predictions.index, predictions.columns], predictions
    )


def test_holdout_labels_do_not_leak_into_classifier(spark, odd_data, tmp_path):
    relabelled = [
        {**report, "is_fraud": 1} if (report["month"] or 0) > 80 else report
        for report in make_edge_case_reports()
    ]
    predictions = index_by_record_id(
        detectors.fit_fraud_classifier(
            spark, write_data_dir(tmp_path, monthly_panel=relabelled)
        )
    )
    assert not predictions.empty
    assert_frame_equal(
        predictions, index_by_record_id(detectors.fit_fraud_classifier(spark, odd_data))
    )


def test_classifier_returns_no_rows_when_training_data_lacks_a_fraud_type(
    spark, tmp_path
):
    reports = [
        report
        for report in make_baseline_reports(range(60, 90))
        if report["fraud_type"] != "ghost" or report["month"] > 80
    ]
    assert detectors.fit_fraud_classifier(
        spark, write_data_dir(tmp_path, monthly_panel=reports)
    ).isEmpty()


def test_large_kmeans_detector_is_independent_of_row_order(
    spark, odd_data, tmp_path, as_if_large
):
    reversed_dir = write_data_dir(
        tmp_path, monthly_panel=reversed(make_edge_case_reports())
    )
    scores, reversed_scores = (
        index_by_record_id(detectors.fit_kmeans_detector(spark, input_dir))
        for input_dir in (odd_data, reversed_dir)
    )
    assert_frame_equal(scores, reversed_scores)
    assert (scores.anomaly_score**2).sum() <= 0.7 * sum_squared_distances(
        standardize_features(score_panel(odd_data))
    )
