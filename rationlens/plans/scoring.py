"""Batch scoring jobs that apply the served models to the panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from rationlens.domain import (
    ANOMALY_QUANTILE,
    CANDIDATE,
    CURRENT,
    FEATURE_COLUMNS,
    TRAINING_CUTOFF,
)
from rationlens.functions.calendar import year_from_month, first_month
from rationlens.functions.numbers import round_half_even
from rationlens.models.clustering import Clusterer
from rationlens.models.forecasting import EFFECT_COLUMNS, Forecaster
from rationlens.models.store import load_clusterer, load_forecaster
from rationlens.operators.flagging import (
    THRESHOLD_RANK_ERROR,
    flag_by_state,
    flag_above_quantile,
    compute_state_thresholds,
)
from rationlens.operators.panel import split_by_month, get_usable_reports, with_trimmed
from rationlens.operators.quantiles import SKETCH_ACCURACY
from rationlens.operators.reports import explode_selections, risk_aggregates
from rationlens.plans.inputs import (
    load_flagged_reports,
    load_holdout_forecast,
    rival_clusterers,
    load_scored_reports,
    load_served_models,
    load_usable_reports,
)
from rationlens.sources import files
from rationlens.sources.scratch import materialize, new_scratch_path
from rationlens.sources.sinks import replace_partitions, replace_table
from rationlens.sources.tables import create_small_df

RESULT_COLUMNS = (
    "record_id",
    "state",
    "district",
    "month",
    "cluster",
    "prediction",
    "anomaly_score",
    "is_anomaly",
)
FORECAST_COLUMNS = ("record_id", "state", "month", "offtake", "prediction")


def final_results(
    usable_df: DataFrame,
    clusterer: Clusterer,
    forecaster: Forecaster,
    rank_error: float = 0.0,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Compute anomaly scores, flags and predictions for usable reports, overwriting existing scores or predictions."""
    flagged = flag_above_quantile(clusterer.score(usable_df), rank_error=rank_error)
    return forecaster.predict(flagged).select(*RESULT_COLUMNS, *extra)


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    reports: str | None = None,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply the saved models to every usable report, and write the anomaly scores, flags and predictions.

    ``reports`` is the path of a Parquet table to score instead of the panel, such as the clustered training output.
    """
    usable_df = (
        get_usable_reports(spark.read.parquet(reports))
        if reports
        else load_usable_reports(spark, data_dir)
    )
    results = final_results(
        usable_df, *load_served_models(spark, models or data_dir), THRESHOLD_RANK_ERROR
    )
    return replace_table(results, output or new_scratch_path(spark, "final_results"))


def forecast_table(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    output: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
) -> DataFrame:
    """Refresh the holdout forecast table using the saved forecaster, without retraining."""
    forecast = load_holdout_forecast(spark, data_dir, models, cutoff).select(
        *FORECAST_COLUMNS
    )
    return replace_table(forecast, output or new_scratch_path(spark, "forecast"))


def explain_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
) -> DataFrame:
    """Decompose each holdout prediction into a baseline and contributions from month, households, price and rainfall."""
    _, holdout_df = split_by_month(load_usable_reports(spark, data_dir), cutoff)
    explained = load_forecaster(spark, models or data_dir).explain(holdout_df)
    return explained.select(
        "record_id",
        "prediction",
        "baseline",
        *[round_half_even(name, 6).alias(name) for name in EFFECT_COLUMNS],
    )


def backfill_scores_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    candidate: str | None = None,
    output: str | None = None,
    from_year: int = 2029,
) -> DataFrame:
    """Backfill only the partitions from ``from_year`` onwards with the candidate model, and summarise every year.

    If ``output`` has no scores yet, all years are first scored with the served model.
    """
    output = output or new_scratch_path(spark, "scores_by_year")
    usable_df = load_usable_reports(spark, data_dir)
    clusterers = rival_clusterers(spark, data_dir, models, candidate)

    def score_reports(df: DataFrame, model_name: str) -> DataFrame:
        scored = clusterers[model_name].score(df)
        metadata_cols = lit(model_name).alias("model_name"), year_from_month(
            "month"
        ).alias("year")
        return scored.select(
            "record_id",
            "state",
            "district",
            "month",
            "cluster",
            "anomaly_score",
            *metadata_cols,
        )

    if not files.read_metadata(spark, f"{output}/_scored"):
        replace_table(score_reports(usable_df, CURRENT), output, partition_by="year")
        files.write_note(spark, f"{output}/_scored", {"model_name": CURRENT})
    backfill_df = usable_df.where(col("month") >= first_month(from_year))
    all_scores = replace_partitions(
        score_reports(backfill_df, CANDIDATE), output, partition_by="year"
    )
    return all_scores.groupBy("year", "model_name").agg(
        count("*").alias("records"), avg("anomaly_score").alias("avg_risk")
    )


def flag_anomalies(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Return the reports above the exact 95th percentile of all scores, for audits that must be reproducible."""
    anomalies = load_flagged_reports(spark, data_dir, models).where("is_anomaly = 1")
    return anomalies.select(
        "record_id",
        "state",
        "district",
        "month",
        "commodity",
        "cluster",
        "anomaly_score",
        "threshold",
    )


def flag_anomalies_per_state(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Return the reports scoring above their state's exact 95th percentile, so that every state has cases to audit."""
    scored = with_trimmed(load_scored_reports(spark, data_dir, models), "state")
    scores = materialize(scored.select("record_id", "state", "anomaly_score"), "scores")
    return (
        flag_by_state(scores, compute_state_thresholds(scores))
        .where("is_anomaly = 1")
        .drop("is_anomaly")
    )


def approx_score_thresholds(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Compute the approximate 95th percentile of the scores in a single pass, overall and per state."""
    selections = explode_selections(
        with_trimmed(load_scored_reports(spark, data_dir, models), "state")
    )
    threshold = percentile_approx(
        "anomaly_score", float(ANOMALY_QUANTILE), SKETCH_ACCURACY
    )
    return selections.groupBy("selection").agg(
        count("*").alias("records"), threshold.alias("threshold")
    )


def explain_anomalies(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Return the top contributing feature of each flagged report, with its observed and typical values."""
    clusterer = load_clusterer(spark, models or data_dir)
    anomalies = flag_above_quantile(
        clusterer.score(load_usable_reports(spark, data_dir))
    ).where("is_anomaly = 1")
    explained = clusterer.explain(anomalies)
    return explained.select(
        "record_id", "anomaly_score", "feature", "observed", "typical", "gap_share"
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Profile every cluster with its risk aggregates and unscaled feature means."""
    clusterer = load_clusterer(spark, models or data_dir)
    flagged = flag_above_quantile(clusterer.score(load_usable_reports(spark, data_dir)))
    profiles = flagged.groupBy("cluster").agg(
        *risk_aggregates(), *[avg(name).alias(name) for name in FEATURE_COLUMNS]
    )
    clusters = create_small_df(
        spark, [[cluster_id] for cluster_id in clusterer.centers], "cluster int"
    )
    return clusters.join(profiles, "cluster", "left").fillna(
        0, ["records", "anomalies"]
    )
