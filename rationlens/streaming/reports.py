"""Streaming jobs that monitor incoming district reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when, window

from rationlens.domain import (
    AMOUNT_COLUMNS,
    MEASURE_COLUMNS,
    REPORT_ORDER_COLUMNS,
    TRAINING_CUTOFF,
)
from rationlens.functions.numbers import all_finite
from rationlens.functions.ratios import is_overdrawn
from rationlens.models.store import load_forecaster
from rationlens.models.threshold import get_or_create_detector
from rationlens.operators.evaluation import rmse
from rationlens.operators.flagging import flag_above_threshold
from rationlens.operators.panel import split_by_month, get_usable_reports, with_trimmed
from rationlens.plans.inputs import load_served_models, load_usable_reports
from rationlens.sources.scratch import new_scratch_path
from rationlens.streaming.runner import BATCHES, StreamRun

_SCORING_COLUMNS = (
    *REPORT_ORDER_COLUMNS,
    "state",
    "district",
    "month",
    *MEASURE_COLUMNS,
)


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    root: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming reports and append those above a precomputed threshold to ``alerts``.

    The threshold is computed once from the reports up to ``cutoff``. Corrections do not retract earlier alerts.
    """
    run = StreamRun(
        spark, root or new_scratch_path(spark, "alert_stream"), batches, interval
    )
    history, _ = split_by_month(load_usable_reports(spark, data_dir), cutoff)
    clusterer, threshold = get_or_create_detector(
        history, models or data_dir, f"{run.root}/detector"
    )
    forecaster = load_forecaster(spark, models or data_dir)

    reports = run.open(data_dir, "monthly_panel", _SCORING_COLUMNS)
    scored = clusterer.score(get_usable_reports(reports))
    alerts = forecaster.predict(
        flag_above_threshold(scored, threshold).where("is_anomaly = 1")
    ).select(
        "record_id",
        "state",
        "district",
        "month",
        "cluster",
        "prediction",
        "anomaly_score",
    )
    return run.into_table(alerts, "alerts")


def stream_over_withdrawal_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Count over-withdrawals per state in four-week sliding windows on ``reported_at``, starting every Monday."""
    run = StreamRun(
        spark, root or new_scratch_path(spark, "window_stream"), batches, interval
    )
    reports = run.open(
        data_dir, "monthly_panel", ["state", "reported_at", *AMOUNT_COLUMNS]
    )
    valid_reports = with_trimmed(
        reports.where(col("state").isNotNull() & all_finite(AMOUNT_COLUMNS)), "state"
    )
    # Spark aligns windows to the Unix epoch, a Thursday, so offset by four days to start on Monday.
    sliding_window = window("reported_at", "28 days", "7 days", startTime="4 days")
    window_totals = valid_reports.groupBy("state", sliding_window).agg(
        count("*").alias("reports"),
        count_if(is_overdrawn()).alias("over_withdrawals"),
        F.sum(
            when(is_overdrawn(), col("offtake") - col("allocation")).otherwise(0.0)
        ).alias("excess"),
    )
    results = window_totals.select(
        "state",
        col("window.start").cast("date").alias("window_start"),
        "reports",
        "over_withdrawals",
        "excess",
    )
    return run.into_table(results, "windows", ["state", "window_start"])


def stream_district_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    root: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running risk metrics, forecast error and the latest report for each district."""
    run = StreamRun(
        spark, root or new_scratch_path(spark, "risk_stream"), batches, interval
    )
    reports = run.open(data_dir, "monthly_panel", _SCORING_COLUMNS)
    usable_reports = get_usable_reports(reports.dropna(subset=["state", "district"]))
    clusterer, forecaster = load_served_models(spark, models or data_dir)
    predictions = with_trimmed(
        forecaster.predict(clusterer.score(usable_reports)), "state", "district"
    )
    latest = F.max(struct(*REPORT_ORDER_COLUMNS, "anomaly_score"))
    district_metrics = predictions.groupBy("state", "district").agg(
        count("*").alias("records"),
        avg("anomaly_score").alias("avg_risk"),
        F.max("anomaly_score").alias("peak_risk"),
        rmse().alias("forecast_rmse"),
        latest.record_id.alias("last_record_id"),
        latest.anomaly_score.alias("last_risk"),
    )
    return run.into_table(district_metrics, "districts", ["state", "district"])
