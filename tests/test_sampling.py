"""Tests for randomized jobs: sampling rates, value preservation and independence from row order."""

import math

import numpy as np
import pytest
from pandas.testing import assert_frame_equal

from rationlens.domain import FRAUD_TYPES
from rationlens.operators.patterns import plant_patterns, with_pattern
from rationlens.operators.sampling import sample_fraction, sample_size
from rationlens.plans.dashboard import report_sample
from rationlens.plans.evaluation import planted_pattern_recall
from rationlens.plans.leakage import inject_anomalies
from rationlens.plans.panel import training_sample
from tests.building import write_data_dir, make_panel_df
from tests.by_hand import index_by_record_id, query, score_panel, trim
from tests.comparing import assert_same_rows
from tests.odd_tables import make_edge_case_reports


def assert_binomial(count: int, trials: int, probability: float) -> None:
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


@pytest.mark.parametrize(
    "draw",
    [(sample_fraction, 0.25), (sample_size, 50), (plant_patterns, 0.3)],
    ids=lambda case: case[0].__name__,
)
def test_random_operators_depend_on_seed_but_not_row_order(spark, draw):
    operator, rate_or_size = draw
    reports = make_edge_case_reports()

    def run_operator(df, seed):
        return sorted(
            map(
                repr,
                operator(df, rate_or_size, seed)
                .select("record_id", "offtake")
                .collect(),
            )
        )

    baseline = run_operator(make_panel_df(spark, reports), 42)
    assert (
        run_operator(make_panel_df(spark, reversed(reports)).repartition(5), 42)
        == baseline
    )
    assert run_operator(make_panel_df(spark, reports), 43) != baseline


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_training_sample_selects_quarter_of_each_state_and_month(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    usable_pdf = score_panel(data_dir)
    sample_pdf = index_by_record_id(training_sample(spark, data_dir))
    assert_frame_equal(
        sample_pdf,
        usable_pdf.loc[sample_pdf.index, sample_pdf.columns],
        check_dtype=False,
    )
    assert_binomial(len(sample_pdf), len(usable_pdf), 0.25)
    for column in ("state", "month"):
        for value, trials in (
            usable_pdf[column].value_counts().loc[lambda counts: counts >= 100].items()
        ):
            assert_binomial((sample_pdf[column] == value).sum(), trials, 0.25)


def test_report_sample_has_fixed_size_and_covers_states_proportionally(
    spark, medium_data
):
    usable_pdf = score_panel(medium_data)
    sample_pdf = index_by_record_id(report_sample(spark, medium_data))
    usable_pdf["state"] = trim(usable_pdf.state)
    assert len(sample_pdf) == 5000
    assert_frame_equal(
        sample_pdf,
        usable_pdf.loc[sample_pdf.index, sample_pdf.columns],
        check_dtype=False,
    )
    for state, trials in (
        usable_pdf.state.value_counts().loc[lambda counts: counts >= 150].items()
    ):
        assert_binomial(
            (sample_pdf.state == state).sum(), trials, 5000 / len(usable_pdf)
        )


def test_sample_larger_than_panel_returns_all_usable_reports(spark, odd_data):
    assert list(index_by_record_id(report_sample(spark, odd_data)).index) == list(
        score_panel(odd_data).index
    )


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_injected_patterns_match_expected_rate_and_offtake_ratios(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    is_valid = "month IS NOT NULL AND isfinite(offtake) AND isfinite(allocation) AND allocation > 0"
    source = query(
        f"SELECT * FROM monthly_panel WHERE {is_valid} ORDER BY record_id", data_dir
    ).set_index("record_id")
    injected = index_by_record_id(inject_anomalies(spark, data_dir))
    assert_frame_equal(
        injected[["month", "allocation"]],
        source[["month", "allocation"]],
        check_dtype=False,
    )
    for fraud_type in FRAUD_TYPES:
        assert_binomial((injected.pattern == fraud_type).sum(), len(injected), 0.07 / 3)
    ratio = injected.offtake / injected.allocation
    assert (injected.offtake == source.offtake)[injected.pattern == "none"].all()
    assert ratio[injected.pattern == "over_withdrawal"].between(1.1, 1.5).all()
    assert ratio[injected.pattern == "diversion"].between(0.2, 0.5).all()
    assert np.isclose(ratio, np.where(injected.month % 3 == 0, 1.8, 0))[
        injected.pattern == "ghost"
    ].all()


def test_rules_detect_every_injected_pattern(spark, small_data):
    injected_df = inject_anomalies(spark, small_data, rate=1.0).withColumnRenamed(
        "pattern", "planted"
    )
    assert with_pattern(injected_df).where("pattern <> planted").isEmpty()


def test_injected_pattern_recall_uses_threshold_from_original_data(
    spark, odd_data, tmp_path
):
    injected = index_by_record_id(inject_anomalies(spark, odd_data, rate=0.5))
    reports = [
        report
        for report in make_edge_case_reports()
        if report["record_id"] in injected.index
    ]
    modified_reports = [
        {**report, "offtake": injected.offtake[report["record_id"]]}
        for report in reports
    ]
    scores = score_panel(
        write_data_dir(tmp_path, monthly_panel=modified_reports)
    ).anomaly_score
    threshold = np.quantile(
        score_panel(odd_data).anomaly_score, 0.95, method="inverted_cdf"
    )
    expected = [
        (
            pattern,
            len(group),
            int((group > threshold).sum()),
            float((group > threshold).mean()),
            float(group.mean()),
        )
        for pattern, group in scores.groupby(injected.pattern)
    ]
    assert_same_rows(planted_pattern_recall(spark, odd_data, rate=0.5), expected)
