"""Jobs that write output are idempotent and can resume after an interruption."""

import logging
from datetime import datetime
from pathlib import Path

import pytest

from rationlens.plans import (
    dashboard,
    detectors,
    districts,
    end_to_end,
    panel,
    returns,
    scoring,
    uploads,
)
from tests.building import write_data_dir, numbered, make_report
from tests.by_hand import score_panel, trim
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import (
    make_edge_case_reports,
    make_edge_case_uploads,
    make_upload_line,
)
from tests.stopping import stopped_at
from tests.test_against_sql import SQL_BY_JOB, drilldown


def list_data_files(directory: Path) -> set[Path]:
    """Return all part files. Spark uses new file names on every write, so equal sets mean nothing was rewritten."""
    return set(directory.rglob("part-*"))


@pytest.mark.parametrize(
    "job",
    [
        returns.prepare_state_years,
        districts.build_monthly_panel,
        panel.publish_panel_csv,
        panel.temporal_split,
        uploads.ingest_panel_uploads,
        scoring.forecast_table,
        detectors.score_with_state_detectors,
        detectors.rate_with_fraud_classifier,
        drilldown,
        dashboard.build_dashboard_tables,
    ],
)
def test_rerun_overwrites_output(spark, small_data, odd_data, tmp_path, job):
    output = (tmp_path / "output").as_uri()
    job(spark, small_data, output=output)
    assert_matches_sql(job(spark, odd_data, output=output), SQL_BY_JOB[job], odd_data)


def test_backfill_does_not_rewrite_earlier_year_partitions(spark, odd_data, tmp_path):
    job = scoring.backfill_scores_by_year
    job(spark, odd_data, output=str(tmp_path))
    earlier_files = list_data_files(tmp_path / "year=2025")
    later_files = list_data_files(tmp_path / "year=2029")
    assert_matches_sql(
        job(spark, odd_data, output=str(tmp_path)), SQL_BY_JOB[job], odd_data
    )
    assert earlier_files and list_data_files(tmp_path / "year=2025") == earlier_files
    assert later_files and not list_data_files(tmp_path / "year=2029") & later_files


def test_merge_result_is_independent_of_batching_and_interruptions(
    spark, odd_data, tmp_path
):
    job = uploads.merge_uploads_into_panel
    output = f"{tmp_path}/merged"

    def merge(lines):
        data_dir = write_data_dir(
            tmp_path / "data",
            monthly_panel=make_edge_case_reports(),
            panel_uploads=lines,
        )
        return job(spark, data_dir, output=output)

    merge(make_edge_case_uploads()[1::2])
    with stopped_at("committed_even.json"):
        merge(make_edge_case_uploads()[::2])
    assert_matches_sql(merge(make_edge_case_uploads()[::2]), SQL_BY_JOB[job], odd_data)
    assert_matches_sql(merge(make_edge_case_uploads()), SQL_BY_JOB[job], odd_data)


def test_merge_parses_only_new_lines_and_skips_write_when_unchanged(
    spark, tmp_path, monkeypatch
):
    job = uploads.merge_uploads_into_panel
    output = tmp_path / "merged"
    parse_lines = uploads.parse_lines
    parsed_counts = []
    monkeypatch.setattr(
        uploads,
        "parse_lines",
        lambda lines_df: parsed_counts.append(lines_df.count())
        or parse_lines(lines_df),
    )
    data_dir = write_data_dir(
        tmp_path / "data",
        monthly_panel=make_edge_case_reports(),
        panel_uploads=make_edge_case_uploads(),
    )
    job(spark, data_dir, output=str(output))
    initial_files = list_data_files(output)
    job(spark, data_dir, output=str(output))
    assert list_data_files(output) == initial_files

    late_line = (
        make_edge_case_uploads()[0][0],
        9999,
        datetime(2035, 1, 1),
        make_upload_line(),
    )
    write_data_dir(
        tmp_path / "data", panel_uploads=[*make_edge_case_uploads(), late_line]
    )
    assert_matches_sql(
        job(spark, data_dir, output=str(output)), SQL_BY_JOB[job], data_dir
    )
    assert parsed_counts == [
        len(make_edge_case_uploads()),
        1,
    ] and initial_files < list_data_files(output)


def test_each_run_scores_only_new_files_using_initial_threshold(
    spark, odd_data, tmp_path
):
    job = uploads.score_new_uploads
    output = tmp_path / "scores"
    initial_lines = [line for line in make_edge_case_uploads() if line[0] > 1]
    initial_dir = write_data_dir(
        tmp_path / "first",
        monthly_panel=make_edge_case_reports(),
        panel_uploads=initial_lines,
    )
    later_dir = write_data_dir(
        tmp_path / "later",
        monthly_panel=numbered([make_report()]),
        panel_uploads=make_edge_case_uploads(),
    )
    job(spark, initial_dir, output=str(output), runs=1)
    initial_files = list_data_files(output)
    with stopped_at("committed_odd.json"):
        job(spark, later_dir, output=str(output), runs=1)
    assert_matches_sql(
        job(spark, later_dir, output=str(output), runs=1), SQL_BY_JOB[job], odd_data
    )
    final_files = list_data_files(output)
    assert_matches_sql(
        job(spark, later_dir, output=str(output)), SQL_BY_JOB[job], odd_data
    )
    assert initial_files < final_files == list_data_files(output)


def test_end_to_end_run_resumes_from_interrupted_stage(spark, odd_data, tmp_path):
    with stopped_at("score.json"):
        end_to_end.run_end_to_end(spark, odd_data, root=str(tmp_path))
    uncommitted_files = list_data_files(tmp_path / "final_results")
    committed_files = list_data_files(tmp_path) - uncommitted_files
    overview_df = end_to_end.run_end_to_end(spark, odd_data, root=str(tmp_path))
    assert (
        committed_files <= list_data_files(tmp_path)
        and uncommitted_files
        and not uncommitted_files & list_data_files(tmp_path)
    )

    usable_reports = score_panel(odd_data)
    selections = {
        **dict(list(usable_reports.groupby(trim(usable_reports.state)))),
        "All": usable_reports,
    }
    expected = [
        (
            name,
            len(reports),
            len(holdout),
            float(holdout.offtake.mean()) if len(holdout) else None,
        )
        for name, reports in selections.items()
        for holdout in [reports.query("month > 80")]
    ]
    assert_same_rows(
        overview_df.select("selection", "records", "forecast_rows", "mean_offtake"),
        expected,
    )
    assert (
        0.04 * len(usable_reports) - 1
        <= overview_df.where("selection = 'All'").first().anomalies
        <= 0.05 * len(usable_reports)
    )


def test_missing_input_error_names_stage_and_table(spark, tmp_path):
    with pytest.raises(
        end_to_end.MissingInputError, match="publish needs .*monthly_panel"
    ):
        end_to_end.run_end_to_end(spark, str(tmp_path))


def test_state_dashboard_kpis_match_kpi_summary(spark, odd_data):
    sections_df = dashboard.build_dashboard_tables(
        spark, odd_data, state="Velmara Hills"
    )
    kpis_df = (
        dashboard.kpi_summary(spark, odd_data)
        .where("selection = 'Velmara Hills'")
        .drop("selection", "list_order")
    )
    assert (
        dict(sections_df.where("section = 'kpi'").drop("section").collect())
        == kpis_df.first().asDict()
    )


def test_empty_dashboard_warns_without_failing(spark, empty_data, caplog):
    with caplog.at_level(logging.WARNING):
        dashboard.build_dashboard_tables(spark, empty_data)
    assert caplog.messages == [dashboard.NO_FORECAST_MESSAGE, dashboard.NO_MAP_MESSAGE]
