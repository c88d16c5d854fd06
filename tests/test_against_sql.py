"""Compare each job that can be expressed in SQL with its reference query."""

from functools import partial, update_wrapper

import pytest

from rationlens.plans import (
    dashboard,
    dashboard_sql,
    detectors,
    detectors_sql,
    districts,
    districts_sql,
    evaluation,
    evaluation_sql,
    exchange,
    exchange_sql,
    leakage,
    leakage_sql,
    panel,
    panel_sql,
    returns,
    returns_sql,
    scoring,
    scoring_sql,
    uploads,
    uploads_sql,
)
from rationlens.streaming import reports, reports_sql, totals, totals_sql
from rationlens.streaming import uploads as upload_stream
from rationlens.streaming import uploads_sql as upload_stream_sql
from tests.comparing import assert_matches_sql

drilldown = update_wrapper(
    partial(dashboard.state_drilldown, state="Velmara Plains"),
    dashboard.state_drilldown,
)

SQL_BY_JOB = {
    returns.resolve_return_headers: returns_sql.RETURN_HEADERS,
    returns.unpivot_returns: returns_sql.LONG_RETURNS,
    returns.first_return_per_state_year: returns_sql.FIRST_RETURN_PER_STATE_YEAR,
    returns.return_conflicts: returns_sql.RETURN_CONFLICTS,
    returns.check_return_totals: returns_sql.RETURN_TOTAL_CHECKS,
    returns.prepare_state_years: returns_sql.PREPARED_STATE_YEARS,
    returns.reconcile_panel_with_returns: returns_sql.PANEL_RETURNS_RECONCILIATION,
    districts.district_codes: districts_sql.DISTRICT_CODES,
    districts.register_coverage: districts_sql.REGISTER_COVERAGE,
    districts.build_monthly_panel: districts_sql.EXPANDED_PANEL,
    districts.spread_totals_by_households: districts_sql.TOTALS_SPREAD_BY_HOUSEHOLDS,
    districts.offtake_per_surveyed_household: districts_sql.OFFTAKE_PER_HOUSEHOLD,
    panel.publish_panel_csv: panel_sql.PUBLISHED_PANEL,
    panel.ratio_features: panel_sql.RATIO_FEATURES,
    panel.calendar_features: panel_sql.CALENDAR_FEATURES,
    panel.panel_quality_profile: panel_sql.QUALITY_PROFILE,
    panel.latest_slot_reports: panel_sql.LATEST_SLOT_REPORTS,
    panel.model_ready_rows: panel_sql.MODEL_READY_ROWS,
    panel.temporal_split: panel_sql.SPLIT_SUMMARY,
    panel.fit_feature_scales: panel_sql.FEATURE_SCALES,
    panel.standardize_features: panel_sql.STANDARDIZED_FEATURES,
    leakage.leakage_rollup: leakage_sql.LEAKAGE_ROLLUP,
    leakage.unlifted_balance: leakage_sql.UNLIFTED_BALANCE,
    leakage.ghost_quarters: leakage_sql.GHOST_QUARTERS,
    leakage.missing_months: leakage_sql.MISSING_MONTHS,
    leakage.classify_offtake_pattern: leakage_sql.OFFTAKE_PATTERNS,
    leakage.pattern_label_agreement: leakage_sql.PATTERN_LABEL_AGREEMENT,
    leakage.tonnes_at_stake: leakage_sql.TONNES_AT_STAKE,
    leakage.correction_impact: leakage_sql.CORRECTION_IMPACT,
    leakage.peer_outliers: leakage_sql.PEER_OUTLIERS,
    detectors.score_with_state_detectors: detectors_sql.STATE_DETECTOR_RESULTS,
    detectors.rate_with_fraud_classifier: detectors_sql.FRAUD_RATINGS,
    exchange.export_native_models: exchange_sql.RESULTS_OF_BOTH_MODELS,
    scoring.explain_forecast: scoring_sql.EXPLAINED_FORECAST,
    scoring.forecast_table: scoring_sql.HOLDOUT_FORECAST,
    scoring.backfill_scores_by_year: scoring_sql.BACKFILLED_YEARS,
    scoring.flag_anomalies: scoring_sql.ANOMALIES,
    scoring.flag_anomalies_per_state: scoring_sql.ANOMALIES_PER_STATE,
    scoring.explain_anomalies: scoring_sql.EXPLAINED_ANOMALIES,
    scoring.cluster_profiles: scoring_sql.CLUSTER_PROFILES,
    evaluation.compare_saved_clusterers: evaluation_sql.CLUSTERER_SILHOUETTES,
    evaluation.compare_saved_forecasters: evaluation_sql.FORECASTER_ERRORS,
    evaluation.model_flag_changes: evaluation_sql.MODEL_FLAG_CHANGES,
    evaluation.detector_quality: evaluation_sql.DETECTOR_QUALITY,
    evaluation.detector_threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.detector_ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.forecast_error_by_segment: evaluation_sql.FORECAST_ERROR_BY_SEGMENT,
    evaluation.seasonal_naive_backtest: evaluation_sql.SEASONAL_NAIVE_ERRORS,
    evaluation.feature_drift: evaluation_sql.FEATURE_DRIFT,
    dashboard.kpi_summary: dashboard_sql.KPI_SUMMARY,
    dashboard.top_anomalies: dashboard_sql.TOP_ANOMALIES,
    dashboard.anomalies_by_state: dashboard_sql.ANOMALIES_BY_STATE,
    dashboard.forecast_vs_actual: dashboard_sql.FORECAST_VS_ACTUAL,
    dashboard.top_risk_districts: dashboard_sql.TOP_RISK_DISTRICTS,
    dashboard.district_risk_trend: dashboard_sql.DISTRICT_RISK_TREND,
    dashboard.anomaly_streaks: dashboard_sql.ANOMALY_STREAKS,
    dashboard.state_risk_map: dashboard_sql.STATE_RISK_MAP,
    dashboard.unmapped_states: dashboard_sql.UNMAPPED_STATES,
    drilldown: dashboard_sql.STATE_DRILLDOWN,
    dashboard.build_dashboard_tables: dashboard_sql.DASHBOARD_SECTIONS,
    uploads.ingest_panel_uploads: uploads_sql.ACCEPTED_LINES,
    uploads.rejected_upload_lines: uploads_sql.REJECTED_LINES,
    uploads.merge_uploads_into_panel: uploads_sql.MERGED_PANEL,
    uploads.score_new_uploads: uploads_sql.SCORED_UPLOADS,
    detectors.refine_saved_centers: detectors_sql.REFINED_CENTERS,
    upload_stream.stream_ingest_uploads: upload_stream_sql.UPLOAD_STATUS_COUNTS,
    totals.stream_standing_totals: totals_sql.CURRENT_TOTALS,
    reports.stream_anomaly_alerts: reports_sql.ANOMALY_ALERTS,
    reports.stream_over_withdrawal_windows: reports_sql.OVER_WITHDRAWAL_WINDOWS,
    reports.stream_district_risk: reports_sql.DISTRICT_RISK,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), SQL_BY_JOB[job], small_data)


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, odd_data, job):
    assert_matches_sql(job(spark, odd_data), SQL_BY_JOB[job], odd_data)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), SQL_BY_JOB[job], empty_data)
