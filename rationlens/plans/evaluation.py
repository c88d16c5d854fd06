"""Jobs that evaluate the saved models on the current reports.

In comparison jobs, ``models`` and ``candidate`` are the directories of the current and candidate models. They default
to the models named ``current`` and ``candidate`` in the input tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from rationlens.domain import (
    ANOMALY_QUANTILE,
    PREDICTOR_COLUMNS,
    SEED,
    SERIES_KEY,
    TRAINING_CUTOFF,
)
from rationlens.functions.calendar import year_from_month, period_index
from rationlens.models.clustering import compare_silhouettes, score_with_clusterers
from rationlens.models.forecasting import compare_errors
from rationlens.models.store import load_clusterer, load_forecaster
from rationlens.operators import evaluation
from rationlens.operators.drift import compute_psi
from rationlens.operators.flagging import flag_above_threshold, compute_score_threshold
from rationlens.operators.panel import (
    split_by_month,
    get_latest_usable_reports,
    get_usable_reports,
    with_trimmed,
)
from rationlens.operators.patterns import FRAUD_RATE, plant_patterns
from rationlens.operators.quantiles import exact_quantiles
from rationlens.operators.reports import explode_selections, forecast_aggregates
from rationlens.operators.series import with_prior_year_value
from rationlens.plans.inputs import (
    load_flagged_reports,
    load_holdout_forecast,
    rival_clusterers,
    rival_forecasters,
    load_scored_reports,
    load_usable_reports,
)
from rationlens.session import run_concurrently
from rationlens.sources.scratch import cached
from rationlens.sources.tables import read_panel, create_small_df


def compare_saved_clusterers(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    candidate: str | None = None,
) -> DataFrame:
    """Compare the saved clusterers by silhouette score and select the best, preferring the current model on ties."""
    clusterers = rival_clusterers(spark, data_dir, models, candidate)
    metrics = compare_silhouettes(load_usable_reports(spark, data_dir), clusterers)
    best = evaluation.select_best(
        {name: silhouette.value for name, silhouette in metrics.items()}, highest=True
    )
    rows = [
        (name, metric.records, metric.clusters_used, metric.value, name == best)
        for name, metric in metrics.items()
    ]
    schema = "model_name string, records bigint, clusters_used int, silhouette double, chosen boolean"
    return create_small_df(spark, rows, schema)


def compare_saved_forecasters(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    candidate: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
) -> DataFrame:
    """Compare the saved forecasters by holdout RMSE and select the best, preferring the current model on ties."""
    _, holdout_df = split_by_month(load_usable_reports(spark, data_dir), cutoff)
    record_count, rmse_by_model = compare_errors(
        holdout_df, rival_forecasters(spark, data_dir, models, candidate)
    )
    best = evaluation.select_best(rmse_by_model, highest=False)
    rows = [
        (name, record_count, rmse, name == best) for name, rmse in rmse_by_model.items()
    ]
    return create_small_df(
        spark, rows, "model_name string, records bigint, rmse double, chosen boolean"
    )


def model_flag_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    candidate: str | None = None,
) -> DataFrame:
    """Show how clusters and flags would change if the candidate clusterer replaced the current one."""
    clusterers = rival_clusterers(spark, data_dir, models, candidate)
    scored_df = score_with_clusterers(load_usable_reports(spark, data_dir), clusterers)
    score_cols = ["current_score", "candidate_score"]
    thresholds = {
        name: quantiles[0].value
        for name, quantiles in exact_quantiles(
            scored_df, score_cols, [ANOMALY_QUANTILE]
        ).items()
    }
    current_flag, candidate_flag = (
        col(name) > thresholds.get(name) for name in score_cols
    )
    return scored_df.groupBy("current_cluster", "candidate_cluster").agg(
        count("*").alias("records"),
        count_if(current_flag & candidate_flag).alias("flagged_both"),
        count_if(current_flag & ~candidate_flag).alias("only_current"),
        count_if(~current_flag & candidate_flag).alias("only_candidate"),
    )


def detector_quality(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of anomaly flags against audit labels, overall and per state."""
    flagged_df = with_trimmed(load_flagged_reports(spark, data_dir, models), "state")
    return evaluation.compute_confusion_matrix(
        explode_selections(flagged_df), ["selection"]
    )


def detector_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    lowest_pct: int = 80,
    highest_pct: int = 99,
) -> DataFrame:
    """Compute the flagged count (audit workload), precision and recall at each percentile threshold."""
    return evaluation.sweep_thresholds(
        load_scored_reports(spark, data_dir, models), range(lowest_pct, highest_pct + 1)
    )


def detector_ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    candidate: str | None = None,
) -> DataFrame:
    """Compute ROC AUC for each saved clusterer and fraud type, using non-fraud reports as negatives."""
    clusterers = rival_clusterers(spark, data_dir, models, candidate)
    score_cols = {name: f"{name}_score" for name in clusterers}
    scored_df = score_with_clusterers(
        load_usable_reports(spark, data_dir).where("is_fraud IN (0, 1)"), clusterers
    )
    with cached(
        scored_df.select("is_fraud", "fraud_type", *score_cols.values())
    ) as labeled_df:
        tasks = {
            name: partial(evaluation.ranking_quality, labeled_df, column)
            for name, column in score_cols.items()
        }
        results = run_concurrently(spark, tasks)
    rows = [
        (name, fraud_type, *metrics)
        for name, by_type in results.items()
        for fraud_type, metrics in by_type.items()
    ]
    schema = "model_name string, fraud_type string, positives bigint, negatives bigint, auc double"
    return create_small_df(spark, rows, schema)


def planted_pattern_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    rate: float = FRAUD_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate a detector without audit labels by injecting synthetic fraud patterns and measuring recall on each.

    The threshold is computed on the original panel. The 'none' row gives the flag rate for unmodified reports.
    """
    detector = load_clusterer(spark, models or data_dir)
    threshold = compute_score_threshold(
        detector.score(load_usable_reports(spark, data_dir))
    )
    injected_df = get_usable_reports(
        plant_patterns(read_panel(spark, data_dir), rate, seed)
    )
    return (
        flag_above_threshold(detector.score(injected_df), threshold)
        .groupBy("pattern")
        .agg(
            count("*").alias("records"),
            F.sum("is_anomaly").alias("flagged"),
            avg("is_anomaly").alias("flag_rate"),
            avg("anomaly_score").alias("avg_risk"),
        )
    )


def forecast_error_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
) -> DataFrame:
    """Break down the current forecaster's holdout error and bias by state, commodity and forecast horizon."""
    forecast_df = load_holdout_forecast(spark, data_dir, models, cutoff).dropna(
        subset=["state", "commodity"]
    )
    return (
        with_trimmed(forecast_df, "state", "commodity")
        .groupBy(
            "state", "commodity", period_index("month", cutoff).alias("horizon_year")
        )
        .agg(
            count("*").alias("records"),
            evaluation.rmse().alias("rmse"),
            avg(F.abs(col("prediction") - col("offtake"))).alias("mae"),
            *forecast_aggregates(),
        )
    )


def seasonal_naive_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
) -> DataFrame:
    """Compare the current forecaster's RMSE per state with a seasonal naive baseline (same month, prior year)."""
    backtest_df = read_panel(spark, data_dir).where(col("month") > cutoff - 12)
    latest_df = get_latest_usable_reports(backtest_df).select(
        *SERIES_KEY, "offtake", *PREDICTOR_COLUMNS
    )
    baseline_df = with_prior_year_value(latest_df, "offtake", "naive").where(
        "naive IS NOT NULL"
    )
    return (
        load_forecaster(spark, models or data_dir)
        .predict(baseline_df)
        .groupBy("state")
        .agg(
            count("*").alias("pairs"),
            evaluation.rmse("naive").alias("naive_rmse"),
            evaluation.rmse().alias("model_rmse"),
        )
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Compute each feature's population stability index (PSI) per holdout year against the training period."""
    train_df, holdout_df = split_by_month(load_usable_reports(spark, data_dir), cutoff)
    return compute_psi(
        train_df, holdout_df.withColumn("year", year_from_month("month")), "year"
    )
