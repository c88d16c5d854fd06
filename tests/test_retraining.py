import numpy as np
import pytest

from rationlens.operators.drift import build_monthly_profile
from rationlens.operators.panel import get_usable_reports
from rationlens.plans.retraining import retrain_on_drift
from rationlens.plans.scoring import score_with_saved_models
from tests.building import (
    write_data_dir,
    make_panel_df,
    make_report,
    make_baseline_reports,
)
from tests.by_hand import index_by_record_id
from tests.comparing import assert_same_rows
from tests.stopping import stopped_at


def make_reports_with_drift(last_month: int) -> list[dict]:
    """Return baseline reports with a price jump after month 92, plus an out-of-range month and an unusable report."""
    reports = [
        report
        for report in make_baseline_reports(range(57, 108), districts=25)
        if report["month"] <= last_month
    ]
    shifted = [
        (
            {**report, "price_index": report["price_index"] + 300}
            if report["month"] > 92
            else report
        )
        for report in reports
    ]
    return [
        *shifted,
        make_report(record_id=-1, month=999),
        make_report(record_id=-2, month=85, offtake=None),
    ]


@pytest.fixture(scope="module")
def reviewed(spark, tmp_path_factory):
    """Run retraining over two full periods and a partial third; return the data directory, output root and results."""
    base_dir = tmp_path_factory.mktemp("retraining")
    data_dir = write_data_dir(
        base_dir / "data", monthly_panel=make_reports_with_drift(107)
    )
    root = f"{base_dir}/root"
    return (
        data_dir,
        root,
        sorted(retrain_on_drift(spark, data_dir, root=root).collect()),
    )


def test_profile_identifies_drifted_feature(spark):
    profile = build_monthly_profile(
        get_usable_reports(make_panel_df(spark, make_reports_with_drift(107))),
        range(1, 81),
    )
    assert profile.records(range(81, 93)) == 600
    assert profile.worst_drift(range(81, 93))[1] < 0.1
    feature, psi = profile.worst_drift(range(93, 105))
    assert feature == "price_index" and psi > 1


def test_retrains_only_on_drift_and_promotes_only_better_models(reviewed):
    stable, drifted, partial, out_of_range = reviewed[2]
    assert [period.records for period in reviewed[2]] == [600, 600, 150, 1]
    assert (out_of_range.first_month, out_of_range.psi, out_of_range.clusterer) == (
        181,
        None,
        drifted.clusterer,
    )
    assert (
        stable.psi < 0.25
        and stable.challenger_rmse is None
        and stable.clusterer == stable.forecaster == "initial"
    )
    assert drifted.drifted_feature == "price_index" and drifted.psi > 0.25
    assert (
        drifted.challenger_rmse < drifted.served_rmse
        and drifted.forecaster == "month_104"
    )
    assert (
        drifted.challenger_cost < drifted.served_cost
        and drifted.clusterer == "month_104"
    )
    assert partial.psi is None and partial.anomalies < partial.records / 4
    assert (partial.clusterer, partial.forecaster) == (
        drifted.clusterer,
        drifted.forecaster,
    )


def test_each_period_is_scored_by_its_served_models(spark, reviewed):
    data_dir, root, periods = reviewed
    results = index_by_record_id(spark.read.parquet(f"{root}/results"))
    for period, models_dir in zip(periods, [data_dir, f"{root}/served"]):
        actual = results[results.period == period.period]
        expected = index_by_record_id(
            score_with_saved_models(spark, data_dir, models=models_dir)
        ).loc[actual.index]
        assert np.allclose(
            actual[["anomaly_score", "prediction"]],
            expected[["anomaly_score", "prediction"]],
        )
        assert np.array_equal(
            actual.is_anomaly, actual.anomaly_score > period.threshold
        )


def test_incremental_and_interrupted_runs_match_single_run(spark, reviewed, tmp_path):
    data_dir, _, periods = reviewed
    root = tmp_path / "root"
    early_report = next(
        report for report in make_reports_with_drift(107) if report["month"] == 104
    )
    initial_dir = write_data_dir(
        tmp_path / "early", monthly_panel=[*make_reports_with_drift(92), early_report]
    )
    assert (
        retrain_on_drift(spark, initial_dir, root=str(root))
        .where("period = 2 AND psi IS NOT NULL")
        .first()
        .records
        == 1
    )
    first_period_files = set((root / "results" / "period=1").iterdir())
    with stopped_at("reviews/2.json"):
        retrain_on_drift(spark, data_dir, root=str(root))
    assert_same_rows(retrain_on_drift(spark, data_dir, root=str(root)), periods)
    assert set((root / "results" / "period=1").iterdir()) == first_period_files


def test_worse_challenger_is_not_promoted(spark, tmp_path):
    """Prices and offtake spike for nine months and then return to baseline, so challengers train only on the spike."""
    reports = [
        (
            {**report, "price_index": 900.0, "offtake": 50 * report["offtake"]}
            if 81 <= report["month"] <= 89
            else report
        )
        for report in make_baseline_reports(range(69, 93), districts=10)
    ]
    period = retrain_on_drift(
        spark, write_data_dir(tmp_path, monthly_panel=reports), recent_months=12
    ).first()
    assert (
        period.challenger_cost > period.served_cost
        and period.challenger_rmse > period.served_rmse
    )
    assert period.psi > 0.25 and period.clusterer == period.forecaster == "initial"


def test_psi_is_computed_for_small_periods(spark, small_data):
    periods = (
        retrain_on_drift(spark, small_data, psi_limit=100)
        .where("last_month <= 176")
        .collect()
    )
    assert len(periods) == 8 and all(
        period.records < 500 and period.psi > 0 for period in periods
    )


def test_empty_input_returns_no_periods(spark, empty_data):
    assert retrain_on_drift(spark, empty_data).isEmpty()


def test_large_panel_training_makes_same_promotion_decisions(
    spark, reviewed, as_if_large
):
    data_dir, _, expected = reviewed
    periods = sorted(retrain_on_drift(spark, data_dir).collect())
    decisions = [
        [(row.records, row.clusterer, row.forecaster) for row in rows]
        for rows in (periods, expected)
    ]
    assert decisions[0] == decisions[1]
