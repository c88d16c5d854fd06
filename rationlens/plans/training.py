"""Model training and selection: fit two clusterers and two forecasters, and keep the best of each."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from rationlens.domain import FEATURE_COLUMNS, SAMPLE_FRACTION, SEED, TRAINING_CUTOFF
from rationlens.functions.ratios import demand_columns
from rationlens.models.clustering import (
    CLUSTERER_KINDS,
    Clusterer,
    compare_silhouettes,
    fit_clusterers,
)
from rationlens.models.forecasting import (
    FORECASTER_KINDS,
    Forecaster,
    compare_errors,
    fit_forecasters,
)
from rationlens.models.store import load_model, save_model
from rationlens.operators.evaluation import select_best
from rationlens.operators.panel import split_by_month
from rationlens.operators.sampling import sample_fraction
from rationlens.plans.inputs import load_usable_reports
from rationlens.plans.scoring import FORECAST_COLUMNS
from rationlens.session import run_concurrently
from rationlens.sources.scratch import materialize, new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import create_small_df

logger = logging.getLogger(__name__)

METRICS_SCHEMA = "task string, candidate string, fit_rows bigint, eval_rows bigint, metric double, chosen boolean"
RELOAD_SCHEMA = "candidate string, loaded_kind string, records bigint, mean_before double, mean_after double, changed_rows bigint"

# Absolute tolerance when comparing a reloaded model's output with the original's.
OUTPUT_TOLERANCE = 1e-9


class EmptyTrainingSetError(ValueError):
    """Raised when there are no usable reports to train on."""


def train_and_select_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    models: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
    fraction: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Fit both clusterers and both forecasters, save the best of each, and return the metrics of all four.

    The selected models are saved to ``clusterer`` and ``forecaster`` under ``models``; the clustered reports and the
    holdout forecast are written to ``clustered`` and ``forecast`` under ``output``. With a ``fraction`` below 1 the
    models are trained on a deterministic sample, but evaluation and scoring still use the unsampled data.
    """
    output = output or new_scratch_path(spark, "training")
    models = models or new_scratch_path(spark, "models")
    return train(
        load_usable_reports(spark, data_dir), output, models, cutoff, fraction, seed
    )


def train_on_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Train and select models using a 25% training sample, to reduce the cost of routine retraining."""
    return train_and_select_models(
        spark, data_dir, output=output, models=models, fraction=SAMPLE_FRACTION
    )


def train(
    usable: DataFrame,
    output: str,
    models: str,
    cutoff: int = TRAINING_CUTOFF,
    fraction: float = 1.0,
    seed: int = SEED,
    *,
    is_stored: bool = False,
) -> DataFrame:
    """Train and select models on any DataFrame of usable reports; see ``train_and_select_models``.

    The input is scanned twice: to materialize the columns for training and evaluation, and to write the clustered
    reports. Set ``is_stored`` to skip materialization if the input is already a Parquet table.
    """
    spark = usable.sparkSession
    features_df = usable if is_stored else _materialize_features(usable)
    sample_df = (
        features_df if fraction >= 1 else sample_fraction(features_df, fraction, seed)
    )
    train_df = _get_training_rows(sample_df, cutoff)
    holdout_df = split_by_month(features_df, cutoff)[1]

    def run_clustering() -> list[tuple]:
        clusterer, metrics = _select_clusterer(sample_df, features_df, seed)
        save_model(spark, clusterer, f"{models}/clusterer")
        clustered = clusterer.score(usable.withColumns(demand_columns())).drop(
            "anomaly_score"
        )
        replace_table(clustered, f"{output}/clustered")
        return metrics

    def run_forecasting() -> list[tuple]:
        forecaster, metrics = _select_forecaster(train_df, holdout_df, seed)
        save_model(spark, forecaster, f"{models}/forecaster")
        replace_table(
            forecaster.predict(holdout_df).select(*FORECAST_COLUMNS),
            f"{output}/forecast",
        )
        return metrics

    task_metrics = run_concurrently(
        spark, {"cluster": run_clustering, "forecast": run_forecasting}
    )
    return create_small_df(
        spark,
        [(task, *row) for task, rows in task_metrics.items() for row in rows],
        METRICS_SCHEMA,
    )


def model_store_roundtrip(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Check that every kind of model produces the same output before and after a save/load round trip."""
    models = models or new_scratch_path(spark, "models")
    features_df = _materialize_features(load_usable_reports(spark, data_dir))
    train_df = _get_training_rows(features_df, TRAINING_CUTOFF)

    def check_roundtrip(fitted: dict[str, Clusterer | Forecaster]) -> list[tuple]:
        checks = {
            kind: partial(_save_and_reload, model, f"{models}/{kind}", features_df)
            for kind, model in fitted.items()
        }
        return list(run_concurrently(spark, checks).values())

    tasks = {
        "cluster": lambda: check_roundtrip(fit_clusterers(features_df).models),
        "forecast": lambda: check_roundtrip(fit_forecasters(train_df).models),
    }
    return create_small_df(
        spark, sum(run_concurrently(spark, tasks).values(), []), RELOAD_SCHEMA
    )


def _materialize_features(usable: DataFrame) -> DataFrame:
    return materialize(
        usable.select("record_id", "state", "month", "hh_count", *FEATURE_COLUMNS),
        "figures",
    )


def _get_training_rows(usable: DataFrame, cutoff: int) -> DataFrame:
    train_df, _ = split_by_month(usable, cutoff)
    if train_df.isEmpty():
        raise EmptyTrainingSetError(
            f"There is no usable report up to month {cutoff}; the saved models are unchanged."
        )
    return train_df


def _select_clusterer(
    sample_df: DataFrame, usable: DataFrame, seed: int
) -> tuple[Clusterer, list[tuple]]:
    fitted = fit_clusterers(sample_df, seed=seed)
    silhouettes = compare_silhouettes(usable, fitted.models)
    best_kind = select_best(
        {kind: score.value for kind, score in silhouettes.items()}, highest=True
    )
    best_kind = best_kind or _default_model_kind(CLUSTERER_KINDS)
    metrics = [
        (kind, fitted.summary.records, score.records, score.value, kind == best_kind)
        for kind, score in silhouettes.items()
    ]
    return fitted.models[best_kind], metrics


def _select_forecaster(
    train_df: DataFrame, holdout_df: DataFrame, seed: int
) -> tuple[Forecaster, list[tuple]]:
    fitted = fit_forecasters(train_df, seed=seed)
    eval_rows, errors = compare_errors(holdout_df, fitted.models)
    best_kind = select_best(errors, highest=False) or _default_model_kind(
        FORECASTER_KINDS
    )
    return fitted.models[best_kind], [
        (kind, fitted.records, eval_rows, error, kind == best_kind)
        for kind, error in errors.items()
    ]


def _default_model_kind(kinds: tuple[str, ...]) -> str:
    logger.warning(
        "There is too little data to compare %s; keeping %s.",
        " with ".join(kinds),
        kinds[0],
    )
    return kinds[0]


def _save_and_reload(
    model: Clusterer | Forecaster, path: str, usable: DataFrame
) -> tuple:
    save_model(usable.sparkSession, model, path)
    reloaded_model = load_model(usable.sparkSession, path)
    comparison_df = _with_model_output(
        _with_model_output(usable, model, "before"), reloaded_model, "after"
    )
    is_unchanged = (col("before_cluster") == col("after_cluster")) & (
        F.abs(col("before") - col("after")) <= OUTPUT_TOLERANCE
    )
    stats = comparison_df.agg(
        count("*"), avg("before"), avg("after"), count("*") - count_if(is_unchanged)
    ).first()
    return model.kind, reloaded_model.kind, *stats


def _with_model_output(
    rows: DataFrame, model: Clusterer | Forecaster, output_col: str
) -> DataFrame:
    if isinstance(model, Clusterer):
        return model.score(rows).withColumnsRenamed(
            {"anomaly_score": output_col, "cluster": f"{output_col}_cluster"}
        )
    return (
        model.predict(rows)
        .withColumnRenamed("prediction", output_col)
        .withColumn(f"{output_col}_cluster", lit(0))
    )
