"""Shared job inputs: loaders for the models and for the usable, scored and forecast panel reports.

``models`` is a model directory, such as one written by a training job. If it is not given, the current models are
loaded from the input tables. ``candidate`` works the same way for the candidate models.
"""

from pyspark.sql import DataFrame, SparkSession

from rationlens.domain import CANDIDATE, CURRENT, TRAINING_CUTOFF
from rationlens.models.clustering import Clusterer
from rationlens.models.forecasting import Forecaster
from rationlens.models.store import (
    load_clusterer_from_tables,
    load_forecaster_from_tables,
    load_clusterer,
    load_forecaster,
)
from rationlens.operators.flagging import flag_above_quantile
from rationlens.operators.panel import (
    split_by_month,
    get_latest_usable_reports,
    get_usable_reports,
)
from rationlens.sources.tables import read_panel


def load_served_models(
    spark: SparkSession, models: str
) -> tuple[Clusterer, Forecaster]:
    """Load the clusterer and forecaster from a model directory."""
    return load_clusterer(spark, models), load_forecaster(spark, models)


def rival_clusterers(
    spark: SparkSession, data_dir: str, models: str | None, candidate: str | None
) -> dict[str, Clusterer]:
    """Load the current and candidate clusterers, in that order."""
    candidate_model = (
        load_clusterer(spark, candidate)
        if candidate
        else load_clusterer_from_tables(spark, data_dir, CANDIDATE)
    )
    return {
        CURRENT: load_clusterer(spark, models or data_dir),
        CANDIDATE: candidate_model,
    }


def rival_forecasters(
    spark: SparkSession, data_dir: str, models: str | None, candidate: str | None
) -> dict[str, Forecaster]:
    """Load the current and candidate forecasters, in that order."""
    candidate_model = (
        load_forecaster(spark, candidate)
        if candidate
        else load_forecaster_from_tables(spark, data_dir, CANDIDATE)
    )
    return {
        CURRENT: load_forecaster(spark, models or data_dir),
        CANDIDATE: candidate_model,
    }


def load_usable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel reports that are valid model inputs, with their ratio columns."""
    return get_usable_reports(read_panel(spark, data_dir))


def load_scored_reports(
    spark: SparkSession, data_dir: str, models: str | None
) -> DataFrame:
    """Load the usable reports and add ``cluster`` and ``anomaly_score``."""
    return load_clusterer(spark, models or data_dir).score(
        load_usable_reports(spark, data_dir)
    )


def load_latest_scored_reports(
    spark: SparkSession, data_dir: str, models: str | None
) -> DataFrame:
    """Like ``load_scored_reports``, but keep only the latest report for each series and month."""
    return load_clusterer(spark, models or data_dir).score(
        get_latest_usable_reports(read_panel(spark, data_dir))
    )


def load_flagged_reports(
    spark: SparkSession, data_dir: str, models: str | None
) -> DataFrame:
    """Load the scored reports and add the exact global quantile ``threshold`` and the ``is_anomaly`` flag."""
    return flag_above_quantile(load_scored_reports(spark, data_dir, models))


def load_holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    models: str | None,
    cutoff: int = TRAINING_CUTOFF,
) -> DataFrame:
    """Load the usable reports after the cutoff and add ``prediction``."""
    _, holdout_df = split_by_month(load_usable_reports(spark, data_dir), cutoff)
    return load_forecaster(spark, models or data_dir).predict(holdout_df)
