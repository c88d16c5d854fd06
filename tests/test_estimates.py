"""Test that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest
from pandas.testing import assert_frame_equal

from rationlens.models.store import load_forecaster
from rationlens.plans.inputs_sql import LATEST_REPORTS_CTE
from rationlens.plans.leakage import (
    approx_districts_overdrawing,
    approx_leakage_quantiles,
)
from rationlens.plans.scoring import approx_score_thresholds, score_with_saved_models
from tests.building import write_data_dir, numbered, make_report
from tests.by_hand import (
    index_by_record_id,
    query,
    score_panel,
    trim,
    predict_with_trees,
    is_within_rank_tolerance,
)


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_score_thresholds_are_within_rank_tolerance(spark, data_dir):
    scored = score_panel(data_dir)
    scores_by_selection = {
        **dict(list(scored.anomaly_score.groupby(trim(scored.state)))),
        "All": scored.anomaly_score,
    }
    actual = approx_score_thresholds(spark, data_dir).collect()
    assert sorted(row.selection for row in actual) == sorted(scores_by_selection)
    for selection, record_count, threshold in actual:
        assert record_count == len(
            scores_by_selection[selection]
        ) and is_within_rank_tolerance(threshold, scores_by_selection[selection], 95)


def test_leakage_quantiles_are_within_rank_tolerance(spark, data_dir):
    reports = score_panel(data_dir)
    group_keys = [
        trim(reports.state),
        trim(reports.commodity),
        2019 + (reports.month - 1) // 12,
    ]
    groups = dict(list(reports.leakage_pct.groupby(group_keys)))
    actual = approx_leakage_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row[:3]]
        assert row.records == len(values)
        assert all(
            is_within_rank_tolerance(row[f"p{percentile:02d}"], values, percentile)
            for percentile in (5, 50, 95)
        )


def assert_districts_are_estimated(spark, data_dir):
    overdrawn_condition = (
        "isfinite(allocation) AND isfinite(offtake) AND offtake > allocation"
    )
    reports = query(
        f"WITH {LATEST_REPORTS_CTE} SELECT month, state, district FROM slotted WHERE {overdrawn_condition}",
        data_dir,
    )
    actual = approx_districts_overdrawing(spark, data_dir).collect()
    assert {
        row.month: row.reports for row in actual
    } == reports.month.value_counts().to_dict()
    for row in actual:
        for estimate, window_months in ((row.districts, 1), (row.districts_12m, 12)):
            window_reports = reports[
                reports.month.between(row.month - window_months + 1, row.month)
            ]
            assert estimate == pytest.approx(
                len(set(zip(window_reports.state, window_reports.district))),
                rel=0.05,
                abs=2,
            )


def test_overdrawing_district_counts_are_within_tolerance(spark, data_dir):
    assert_districts_are_estimated(spark, data_dir)


def test_district_counts_stay_accurate_when_cardinality_exceeds_sketch_registers(
    spark, tmp_path
):
    reports = [
        make_report(district=f"D{i % 30_000}", month=1 + i // 20_000, offtake=11.0)
        for i in range(60_000)
    ]
    assert_districts_are_estimated(
        spark, write_data_dir(tmp_path, monthly_panel=numbered(reports))
    )


def test_scoring_results_are_exact_except_for_anomaly_threshold(spark, data_dir):
    expected = score_panel(data_dir)
    actual = index_by_record_id(score_with_saved_models(spark, data_dir))
    expected["prediction"] = predict_with_trees(
        load_forecaster(spark, data_dir), expected
    )
    exact_columns = actual.columns.drop("is_anomaly")
    assert_frame_equal(
        actual[exact_columns], expected[exact_columns], check_dtype=False, rtol=1e-9
    )
    threshold = actual.anomaly_score[actual.is_anomaly == 0].max()
    assert is_within_rank_tolerance(threshold, expected.anomaly_score, 95)
    assert np.array_equal(actual.is_anomaly, actual.anomaly_score > threshold)
