"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rationlens.models.store import load_clusterer_from_tables, save_model_by_role
from rationlens.plans import uploads_sql
from rationlens.sources.batch_log import BatchLog
from rationlens.sources.tables import table_path
from rationlens.streaming import reports, totals, uploads
from tests.building import write_data_dir, numbered, make_report, write_parquet_file
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import make_edge_case_reports, make_edge_case_uploads
from tests.stopping import stopped_at
from tests.test_against_sql import SQL_BY_JOB


def add_input_file(data_dir: str, table: str, name: str, rows: list) -> None:
    """Atomically add a file to a table's directory so a running stream never reads a partial file."""
    hidden_path = Path(table_path(data_dir, table), f".{name}")
    write_parquet_file(hidden_path, table, rows)
    hidden_path.rename(hidden_path.with_name(f"{name}.parquet"))


def write_shuffled_input_files(directory: Path, table: str, rows: list) -> str:
    data_dir = write_data_dir(directory)
    rows = random.Random(4).sample(rows, len(rows))
    for file_index in range(3):
        add_input_file(data_dir, table, str(file_index), rows[file_index::3])
    return data_dir


def run_with_restarts(job, spark, data_dir: str, root: str):
    for marker_written in (False, True):
        with stopped_at("committed_odd.json", marker_written):
            job(spark, data_dir, root=root)
    return job(spark, data_dir, root=root)


@pytest.mark.parametrize(
    "job",
    [
        reports.stream_anomaly_alerts,
        reports.stream_over_withdrawal_windows,
        reports.stream_district_risk,
        totals.stream_standing_totals,
    ],
)
def test_report_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, job):
    data_dir = write_shuffled_input_files(
        tmp_path / "data", "monthly_panel", make_edge_case_reports()
    )
    root = f"{tmp_path}/root"
    assert_matches_sql(
        run_with_restarts(job, spark, data_dir, root), SQL_BY_JOB[job], data_dir
    )
    assert BatchLog(spark, root).next_batch() == 3


def test_upload_stream_stores_each_line_exactly_once(spark, tmp_path):
    job = uploads.stream_ingest_uploads
    data_dir = write_shuffled_input_files(
        tmp_path / "data", "panel_uploads", make_edge_case_uploads()
    )
    root = f"{tmp_path}/root"
    run_with_restarts(job, spark, data_dir, root)
    add_input_file(data_dir, "panel_uploads", "again", make_edge_case_uploads()[:20])
    assert_matches_sql(job(spark, data_dir, root=root), SQL_BY_JOB[job], data_dir)
    output_tables = BatchLog(spark, root).tables()
    assert_matches_sql(output_tables["accepted"], uploads_sql.ACCEPTED_LINES, data_dir)
    assert_matches_sql(
        output_tables["quarantine"], uploads_sql.REJECTED_LINES, data_dir
    )
    assert_matches_sql(output_tables["tally"], SQL_BY_JOB[job], data_dir)


def test_rows_added_to_single_file_source_are_processed_on_next_run(spark, tmp_path):
    job = reports.stream_over_withdrawal_windows
    root = f"{tmp_path}/root"
    for rows in (make_edge_case_reports()[::3], make_edge_case_reports() * 2):
        data_dir = write_data_dir(tmp_path / "data", monthly_panel=rows)
        assert_matches_sql(
            job(spark, data_dir, root=root, batches=1), SQL_BY_JOB[job], data_dir
        )
    with pytest.raises(ValueError, match="single file"):
        job(spark, data_dir, root=root, interval="1 minute")


def test_correction_fully_replaces_previous_values_in_totals(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data")
    root = f"{tmp_path}/root"
    valid = make_report(district="VEL_D02", offtake=0.001)
    mistyped = make_report(allocation=9e13, offtake=1e300)
    add_input_file(data_dir, "monthly_panel", "first", numbered([valid, mistyped]))
    assert totals.stream_standing_totals(
        spark, data_dir, root=root
    ).first().offtake == pytest.approx(1e300)
    add_input_file(
        data_dir,
        "monthly_panel",
        "correction",
        numbered([make_report(offtake=None)], first=3),
    )
    corrected_df = totals.stream_standing_totals(spark, data_dir, root=root)
    assert_same_rows(corrected_df, [("Velmara Plains", 1, 2, 1, 10.0, 0.001)])


def test_alert_criteria_are_unaffected_by_new_data_or_new_model(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data")
    root = f"{tmp_path}/root"
    add_input_file(data_dir, "monthly_panel", "first", numbered([make_report()] * 5))
    assert reports.stream_anomaly_alerts(spark, data_dir, root=root).isEmpty()
    save_model_by_role(
        spark, load_clusterer_from_tables(spark, data_dir, "candidate"), data_dir
    )
    add_input_file(
        data_dir,
        "monthly_panel",
        "late",
        numbered([make_report()] + [make_report(offtake=50.0)] * 200, first=6),
    )
    assert reports.stream_anomaly_alerts(spark, data_dir, root=root).count() == 200


def test_stream_fails_when_batch_log_does_not_match_checkpoint(
    spark, odd_data, tmp_path
):
    (tmp_path / "committed_odd.json").write_text('{"batch": 5}')
    with pytest.raises(
        StreamingQueryException, match="is at batch 0, but its tables at 6"
    ):
        reports.stream_over_withdrawal_windows(spark, odd_data, root=str(tmp_path))


def test_running_stream_keeps_output_table_up_to_date(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data")
    root = f"{tmp_path}/root"
    job = reports.stream_district_risk
    log = BatchLog(spark, root)

    def await_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while log.next_batch() < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)
        assert_matches_sql(log.tables()["districts"], SQL_BY_JOB[job], data_dir)

    add_input_file(data_dir, "monthly_panel", "first", make_edge_case_reports()[::2])
    with ThreadPoolExecutor(1) as pool:
        pool.submit(job, spark, data_dir, root=root, interval="200 milliseconds")
        try:
            await_batches(1)
            add_input_file(
                data_dir, "monthly_panel", "second", make_edge_case_reports()[1::2]
            )
            await_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
