"""Jobs that fit anomaly detectors and the fraud classifier and save them to the ``models`` directory."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rationlens.domain import SEED, TRAINING_CUTOFF
from rationlens.models import clustering, fraud
from rationlens.models.clustering import BISECTING_KMEANS, CLUSTERS, ITERATIONS, KMEANS
from rationlens.models.scaling import summarize_features
from rationlens.models.state_detectors import (
    MIN_REPORTS,
    STATE_DETECTORS,
    fit_per_state,
    load_state_detectors,
    score_per_state,
)
from rationlens.models.store import save_model_by_role, load_clusterer, model_path
from rationlens.operators.evaluation import select_best
from rationlens.operators.flagging import flag_by_state, compute_state_thresholds
from rationlens.operators.panel import split_by_month, with_trimmed
from rationlens.plans.inputs import load_usable_reports
from rationlens.session import run_concurrently
from rationlens.sources.scratch import materialize, new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import to_ddl, create_small_df

logger = logging.getLogger(__name__)

REPORT_COLUMNS = ("record_id", "state", "district", "month")
STATE_SCORE_COLUMNS = ("record_id", "state", "cluster", "anomaly_score")
RATING_COLUMNS = ("fraud_probability", "likely_type")
CLUSTER_COUNTS_SCHEMA = "k int, records bigint, total_cost double, cost double, silhouette double, chosen boolean"


def fit_kmeans_detector(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    clusters: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save k-means on the usable reports, and score each by its distance to the nearest centroid."""
    return _fit_and_score(
        load_usable_reports(spark, data_dir), KMEANS, models, clusters, seed
    )


def fit_bisecting_detector(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    clusters: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save bisecting k-means on the usable reports, and score each by its distance to its assigned centroid."""
    return _fit_and_score(
        load_usable_reports(spark, data_dir), BISECTING_KMEANS, models, clusters, seed
    )


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    counts: Sequence[int] = (2, 4, 6, 8, 10),
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means for each k in ``counts`` and save the best model by silhouette, breaking ties by smallest k."""
    usable_df = load_usable_reports(spark, data_dir)
    summary = summarize_features(usable_df)
    if not summary.records:
        return create_small_df(
            spark,
            [(k, 0, 0.0, 0.0, None, False) for k in counts],
            CLUSTER_COUNTS_SCHEMA,
        )
    candidates = {k: (KMEANS, k) for k in sorted(counts)}
    clusterers = clustering.fit_with_scaling(
        usable_df, summary.records, summary.scaling, candidates, seed
    )

    metric_tasks = {
        "costs": partial(clustering.compare_costs, usable_df, clusterers),
        "silhouettes": partial(clustering.compare_silhouettes, usable_df, clusterers),
    }
    costs, silhouette_results = run_concurrently(spark, metric_tasks).values()
    silhouettes = {k: silhouette.value for k, silhouette in silhouette_results.items()}
    best_k = select_best(silhouettes, highest=True) or min(clusterers)
    save_model_by_role(spark, clusterers[best_k], models)
    rows = [
        (k, summary.records, summary.total_cost, costs[k], silhouettes[k], k == best_k)
        for k in clusterers
    ]
    return create_small_df(spark, rows, CLUSTER_COUNTS_SCHEMA)


def refine_saved_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    output: str | None = None,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Warm-start k-means from the saved centroids on the current reports, so cluster IDs stay stable.

    The refined model is saved to the model directory ``output``, where ``score_with_saved_models`` can load it.
    """
    usable_df = load_usable_reports(spark, data_dir)
    refined_model = clustering.refine_centers(
        load_clusterer(spark, models or data_dir), usable_df, iterations
    )
    save_model_by_role(spark, refined_model, output)
    cluster_stats_df = (
        refined_model.score(usable_df)
        .groupBy(col("cluster").alias("cluster_no"))
        .agg(
            count("*").alias("records"), F.sum(col("anomaly_score") ** 2).alias("cost")
        )
    )
    schema = to_ddl(
        {"cluster_no": "int", **dict.fromkeys(refined_model.scaling.divisors, "double")}
    )
    centers_df = create_small_df(
        spark,
        [(cluster, *center) for cluster, center in refined_model.centers.items()],
        schema,
    )
    return centers_df.join(cluster_stats_df, "cluster_no", "left").fillna(
        0, ["records", "cost"]
    )


def fit_state_detectors(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    clusters: int = CLUSTERS,
    fewest_reports: int = MIN_REPORTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit one detector per state and score each state's reports against its own baseline.

    Each state's scaling divisors, centroids and threshold are saved to the ``state_detectors`` table under ``models``.
    """
    usable_df = with_trimmed(load_usable_reports(spark, data_dir), "state")
    detectors_df = fit_per_state(usable_df, clusters, fewest_reports, seed)
    scored_df = score_per_state(usable_df, detectors_df).where("cluster IS NOT NULL")
    state_scores_df = materialize(scored_df.select(*STATE_SCORE_COLUMNS), "scores")
    detectors_with_thresholds_df = detectors_df.join(
        compute_state_thresholds(state_scores_df), "state"
    )
    saved_detectors_df = replace_table(
        detectors_with_thresholds_df, model_path(spark, models, STATE_DETECTORS)
    )
    return flag_by_state(
        state_scores_df, saved_detectors_df.select("state", "threshold")
    ).drop("threshold")


def score_with_state_detectors(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score and flag the usable reports with the saved per-state detectors and thresholds, and write the results.

    Nothing is refitted, so each report is scored independently. Results are null for states without a detector.
    """
    detectors_df = load_state_detectors(spark, models or data_dir)
    scored_df = score_per_state(
        with_trimmed(load_usable_reports(spark, data_dir), "state"), detectors_df
    )
    flagged_df = flag_by_state(scored_df, detectors_df.select("state", "threshold"))
    results_df = flagged_df.select(
        *REPORT_COLUMNS, "cluster", "anomaly_score", "is_anomaly"
    )
    return replace_table(results_df, output or new_scratch_path(spark, "state_results"))


def fit_fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit a classifier on audit labels up to the cutoff, and predict fraud probability and type for later reports."""
    train_df, holdout_df = split_by_month(load_usable_reports(spark, data_dir), cutoff)
    classifier = fraud.fit_classifier(train_df, seed)
    if classifier is None:
        logger.warning(
            "The audits up to month %d do not cover every verdict and type of fraud.",
            cutoff,
        )
        return create_small_df(
            spark, [], "record_id bigint, fraud_probability double, likely_type string"
        )
    classifier.save(spark, model_path(spark, models, fraud.KIND))
    return classifier.predict(holdout_df).select("record_id", *RATING_COLUMNS)


def rate_with_fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score every usable report with the saved fraud classifier, ignoring audit labels, and write the predictions."""
    scored_df = fraud.load_classifier(spark, models or data_dir).predict(
        load_usable_reports(spark, data_dir)
    )
    return replace_table(
        scored_df.select(*REPORT_COLUMNS, *RATING_COLUMNS),
        output or new_scratch_path(spark, "ratings"),
    )


def _fit_and_score(
    usable_df: DataFrame, kind: str, models: str | None, clusters: int, seed: int
) -> DataFrame:
    spark = usable_df.sparkSession
    clusterer = clustering.fit_clusterers(usable_df, [kind], clusters, seed).models.get(
        kind
    )
    if clusterer is None:
        logger.warning("There is no usable report to fit a detector on.")
        return create_small_df(
            spark, [], "record_id bigint, cluster int, anomaly_score double"
        )
    save_model_by_role(spark, clusterer, models)
    return clusterer.score(usable_df).select("record_id", "cluster", "anomaly_score")
