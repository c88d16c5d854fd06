"""Retraining avoids redundant scans of each month and limits how many reports are cached at once."""

import numpy as np
import pyarrow as pa
import pytest

from rationlens.domain import FEATURE_COLUMNS
from rationlens.models import forest
from rationlens.models.blocks import sampling_key, packed_points, unpack
from rationlens.models.grid import BinGrid
from rationlens.operators import drift
from rationlens.operators.panel import get_usable_reports
from rationlens.plans import retraining
from rationlens.session import default_setting
from tests.building import write_data_dir, make_panel_df, make_baseline_reports


def make_reports_with_two_drifts() -> list[dict]:
    """Return baseline reports with price jumps after months 80 and 92, and many tied storage losses."""
    return [
        {
            **report,
            "price_index": report["price_index"]
            + 300 * ((report["month"] > 80) + (report["month"] > 92)),
            "storage_loss": report["storage_loss"] // 4,
        }
        for report in make_baseline_reports(range(69, 105), districts=10)
    ]


@pytest.fixture(scope="module")
def calls(spark, tmp_path_factory):
    """Retrain over two drifting periods and record the arguments used to count bins, run actions and write results."""
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("shifting"),
        monthly_panel=make_reports_with_two_drifts(),
    )
    call_args = {}

    def spy_on(module, name):
        original, call_args[name] = getattr(module, name), []
        patch.setattr(
            module, name, lambda *args: call_args[name].append(args) or original(*args)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(retraining, "CACHED_PER_CORE", 1, raising=False)
        spy_on(drift, "_count_bins")
        spy_on(retraining, "run_concurrently")
        spy_on(retraining, "replace_partitions")
        periods = retraining.retrain_on_drift(spark, data_dir).collect()
    assert [(period.records, period.psi > 1) for period in periods] == [(240, True)] * 2
    return call_args


def test_drift_monitoring_counts_each_new_report_once(calls):
    assert sum(df.count() for df, *_ in calls["_count_bins"]) == 480


def test_scoring_does_not_rescan_panel_per_model(calls):
    ((results_df, *_),) = calls["replace_partitions"]
    assert results_df.inputFiles() and not [
        path for path in results_df.inputFiles() if "monthly_panel" in path
    ]


def test_periods_exceeding_cache_budget_are_fitted_sequentially(calls):
    periods_per_call = [
        {key[0] for key in actions if isinstance(key, tuple)}
        for _, actions in calls["run_concurrently"]
    ]
    assert list(filter(None, periods_per_call)) == [{1}, {2}]


def test_psi_matches_numpy_reference(spark):
    usable_df = get_usable_reports(make_panel_df(spark, make_reports_with_two_drifts()))
    profile = drift.build_monthly_profile(usable_df, range(69, 75))
    reports = usable_df.toPandas()
    psi_by_feature = {}
    for feature in FEATURE_COLUMNS:
        bins = np.searchsorted(
            [cut.value for cut in profile.cuts[feature]], reports[feature]
        )
        masks = reports.month.between(69, 74), reports.month.between(75, 80)
        baseline, current = (
            (np.bincount(bins[mask], minlength=10) + 1) / (mask.sum() + 10)
            for mask in masks
        )
        psi_by_feature[feature] = (
            (current - baseline) * np.log(current / baseline)
        ).sum()
    assert profile.worst_drift(range(75, 81)) == (
        max(psi_by_feature, key=psi_by_feature.get),
        pytest.approx(max(psi_by_feature.values())),
    )


def test_packed_blocks_are_sent_in_bounded_arrow_batches(spark):
    def measure_batches(batches):
        yield pa.record_batch(
            {"size": pa.array([batch.nbytes for batch in batches], pa.int64())}
        )

    df = spark.range(0, 150_000, 1, 1).selectExpr(
        "id AS record_id", *[f"sin(id) AS {name}" for name in FEATURE_COLUMNS]
    )
    with packed_points(df, 150_000, FEATURE_COLUMNS, 1) as blocks:
        batch_sizes = [
            row.size
            for row in blocks.mapInArrow(measure_batches, "size bigint").collect()
        ]
    assert sum(batch_sizes) >= 12_000_000 and max(batch_sizes) < 9_000_000


def test_default_setting_spans_overlapping_contexts_and_respects_user_config(spark):
    conf_key = "spark.rationlens.made.up"
    first = default_setting(spark, conf_key, 1)
    second = default_setting(spark, conf_key, 2)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "1"
    assert spark.conf.get(conf_key, None) is None
    spark.conf.set(conf_key, 3)
    with default_setting(spark, conf_key, 1):
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key) == "3"
    spark.conf.unset(conf_key)


def test_forest_splits_skewed_cell_across_tasks_and_preserves_bootstrap_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "block_tasks", lambda *args: 4)
    df = spark.range(8_000).selectExpr(
        "id AS record_id", "if(id < 40, 1, 2) AS month", "1D AS offtake"
    )
    batches = (
        forest._aggregate_bootstrap_samples(df, BinGrid({"month": [1.0]}, 8_000), 1, 7)
        .toArrow()
        .to_batches()
    )
    cells, sums = (np.hstack(parts) for parts in zip(*unpack(batches)))
    assert sorted(cells) == [0, 1, 1, 1, 1] and sums[0].max() < 2_500
    assert (
        sums[0].sum()
        == forest.bootstrap_counts(
            df.select(sampling_key(7)).toPandas().key.to_numpy(), 0
        ).sum()
    )
