"""Tests for query plan properties that affect performance at scale but are not visible in job output."""

import re
from dataclasses import replace

import pytest

from rationlens.domain import PREDICTOR_COLUMNS
from rationlens.models.grid import fit_bin_grid
from rationlens.models.state_detectors import score_per_state
from rationlens.models.trees import TreeNode
from rationlens.operators.uploads import parse_lines
from rationlens.plans import dashboard, leakage, panel, scoring
from rationlens.plans.inputs import load_served_models, load_usable_reports
from rationlens.sources.tables import read_table, create_small_df


@pytest.fixture
def plan(spark, odd_data, capsys):
    def explain(job, mode="formatted") -> str:
        job(spark, odd_data).explain(mode)
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (panel.model_ready_rows, 0),
        (scoring.flag_anomalies, 0),
        (scoring.explain_anomalies, 0),
        (scoring.explain_forecast, 0),
        (dashboard.report_sample, 0),
        (dashboard.forecast_vs_actual, 1),
        (panel.latest_slot_reports, 1),
        (leakage.missing_months, 2),
    ],
)
def test_job_scans_panel_once_without_python_udfs_or_joins(plan, job, shuffles):
    operators = steps(plan(job))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [
        name
        for name in operators
        if re.search("Python|Pandas|Arrow|Join|Cartesian", name)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(dashboard.forecast_vs_actual)
    assert re.search(r"PushedFilters: .*GreaterThan\(month,80\)", plan_text)
    assert not re.search(
        r"ReadSchema: .*(district|commodity|fraud_type|reported_at|record_id)",
        plan_text,
    )


@pytest.mark.parametrize(
    "job, reducer",
    [
        (panel.latest_slot_reports, "SortAggregate"),
        (dashboard.top_anomalies, "WindowGroupLimit"),
    ],
)
def test_hot_keys_are_reduced_before_shuffle(plan, job, reducer):
    operators = steps(plan(job))
    assert operators.index(reducer) < operators.index("Exchange")


def test_generated_methods_stay_under_jit_limit(spark, small_data, capsys):
    """The JVM does not JIT-compile methods over 8000 bytes, and interpreting them is an order of magnitude slower."""
    usable_df = load_usable_reports(spark, small_data)
    clusterer, forecaster = load_served_models(spark, small_data)
    many_centers = {
        cluster_id: [cluster_id + index / 10 for index in range(9)]
        for cluster_id in range(12)
    }
    full_trees = [
        TreeNode(
            tree_id,
            node_id,
            PREDICTOR_COLUMNS[node_id % 4] if node_id < 32 else None,
            tree_id + node_id / 64,
            node_id / 7,
            0.1,
        )
        for tree_id in range(20)
        for node_id in range(1, 64)
    ]
    detectors_df = create_small_df(
        spark,
        [("Halvenor", [1.0] * 9, list(many_centers.values())[:6], list(range(6)))],
        "state string, divisors array<double>, centers array<array<double>>, cluster_numbers array<int>",
    )
    dfs_by_name = {
        "explained": clusterer.explain(clusterer.score(usable_df)),
        "results": forecaster.predict(
            replace(clusterer, centers=many_centers).score(usable_df)
        ),
        "forecast": replace(forecaster, nodes=full_trees).predict(usable_df),
        "effects": replace(forecaster, nodes=full_trees).explain(usable_df),
        "grid": fit_bin_grid(usable_df).cells(usable_df),
        "per state": score_per_state(usable_df, detectors_df),
        "uploads": parse_lines(read_table(spark, small_data, "panel_uploads")),
    }
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name, df in dfs_by_name.items():
            df.explain("codegen")
            assert (
                max(
                    map(
                        int,
                        re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out),
                    )
                )
                < 8000
            ), name
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
