"""Jobs that fit offtake forecasters and save them to the ``models`` directory."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rationlens.domain import PREDICTOR_COLUMNS, SEED, SERIES_KEY, TRAINING_CUTOFF
from rationlens.models.forecasting import (
    BOOSTED_TREES,
    FORECASTER_KINDS,
    MEAN_OFFTAKE,
    RANDOM_FOREST,
    compare_errors,
    constant_forecaster,
    fit_forecasters,
)
from rationlens.models.store import save_model_by_role
from rationlens.operators.evaluation import select_best
from rationlens.operators.panel import split_by_month, get_latest_usable_reports
from rationlens.operators.partitioning import shuffles_sized_for
from rationlens.operators.series import build_next_year_features
from rationlens.plans.inputs import load_usable_reports
from rationlens.plans.scoring import FORECAST_COLUMNS
from rationlens.session import run_concurrently
from rationlens.sources.scratch import materialize, new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import read_panel, create_small_df

logger = logging.getLogger(__name__)

BACKTEST_SCHEMA = (
    "cutoff int, candidate string, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double, "
    "chosen boolean"
)


def fit_boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit gradient-boosted trees on reports up to the cutoff, save the model, and predict holdout offtake."""
    return _fit_and_forecast(
        load_usable_reports(spark, data_dir), BOOSTED_TREES, models, cutoff, seed
    )


def fit_forest_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit a random forest on reports up to the cutoff, save the model, and predict holdout offtake."""
    return _fit_and_forecast(
        load_usable_reports(spark, data_dir), RANDOM_FOREST, models, cutoff, seed
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[int] = (80, 104, 128, 152),
    horizon: int = 12,
    seed: int = SEED,
) -> DataFrame:
    """Backtest both forecaster types at several cutoffs so that model selection does not depend on a single split.

    Each model is trained up to the cutoff and evaluated on the next ``horizon`` months against a baseline that
    always predicts the mean. Cutoffs with an empty training or test set are skipped.
    """
    usable = materialize(
        load_usable_reports(spark, data_dir).select(
            "record_id", "offtake", *PREDICTOR_COLUMNS
        ),
        "figures",
    )
    tasks = {
        cutoff: partial(_backtest, usable, cutoff, horizon, seed) for cutoff in cutoffs
    }
    return create_small_df(
        spark, sum(run_concurrently(spark, tasks).values(), []), BACKTEST_SCHEMA
    )


def forecast_next_year(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    output: str | None = None,
    kind: str = RANDOM_FOREST,
    seed: int = SEED,
) -> DataFrame:
    """Write a forecast for each active series over the twelve months after the data ends, for allocation planning."""
    panel_df = read_panel(spark, data_dir)
    with shuffles_sized_for(spark, panel_df.count()):
        latest_df = get_latest_usable_reports(panel_df).select(
            "record_id", *SERIES_KEY, "offtake", *PREDICTOR_COLUMNS
        )
        latest_df = materialize(latest_df, "standing_reports")
    forecaster = fit_forecasters(latest_df, [kind], seed).models.get(kind)
    if forecaster is None:
        logger.warning("There is no usable standing report, so the forecast is empty.")
        forecaster = constant_forecaster(0.0)
    else:
        save_model_by_role(spark, forecaster, models)
    last_month = latest_df.agg(F.max("month")).first()[0] or 0
    return replace_table(
        forecaster.predict(build_next_year_features(latest_df, last_month)),
        output or new_scratch_path(spark, "next_year"),
    )


def _fit_and_forecast(
    usable: DataFrame, kind: str, models: str | None, cutoff: int, seed: int
) -> DataFrame:
    spark = usable.sparkSession
    train_df, test_df = split_by_month(usable, cutoff)
    forecaster = fit_forecasters(train_df, [kind], seed).models.get(kind)
    if forecaster is None:
        logger.warning(
            "There is no usable report up to month %d to fit a forecaster on.", cutoff
        )
        return create_small_df(
            spark,
            [],
            "record_id bigint, state string, month int, offtake double, prediction double",
        )
    save_model_by_role(spark, forecaster, models)
    return forecaster.predict(test_df).select(*FORECAST_COLUMNS)


def _backtest(usable: DataFrame, cutoff: int, horizon: int, seed: int) -> list[tuple]:
    train_df, test_df = split_by_month(
        usable.where(col("month") <= cutoff + horizon), cutoff
    )
    if test_df.isEmpty():
        return []
    fit_result = fit_forecasters(train_df, [*FORECASTER_KINDS, MEAN_OFFTAKE], seed)
    if not fit_result.records:
        return []
    test_count, rmse_by_kind = compare_errors(test_df, fit_result.models)
    baseline_rmse = rmse_by_kind.pop(MEAN_OFFTAKE)
    best_kind = select_best(rmse_by_kind, highest=False)
    return [
        (
            cutoff,
            kind,
            fit_result.records,
            test_count,
            rmse,
            baseline_rmse,
            kind == best_kind,
        )
        for kind, rmse in rmse_by_kind.items()
    ]
