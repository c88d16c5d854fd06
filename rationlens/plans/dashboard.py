"""Jobs that build the dashboard tables. Every metric is computed over all reports, never over a sample."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from rationlens.domain import ALL_STATES, SEED, SERIES_MONTH_KEY, TRAINING_CUTOFF
from rationlens.functions.columns import ColumnOrName
from rationlens.functions.numbers import round_half_even
from rationlens.functions.text import trimmed
from rationlens.models.store import load_forecaster
from rationlens.operators import regions, reports
from rationlens.operators.flagging import flag_above_quantile
from rationlens.operators.panel import split_by_month, with_trimmed
from rationlens.operators.sampling import sample_size
from rationlens.operators.series import find_streaks
from rationlens.plans.inputs import (
    load_flagged_reports,
    load_holdout_forecast,
    load_scored_reports,
    load_latest_scored_reports,
    load_served_models,
    load_usable_reports,
)
from rationlens.plans.scoring import FORECAST_COLUMNS, final_results, forecast_table
from rationlens.session import run_concurrently
from rationlens.sources.scratch import materialize, new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import read_panel, read_table

logger = logging.getLogger(__name__)

# Columns shown on the dashboard for an individual report.
DISPLAY_COLUMNS = (
    "record_id",
    "state",
    "district",
    "month",
    "anomaly_score",
    "is_anomaly",
    "prediction",
)

# Number of hash buckets used to partition the drill-down results by state. Unlike the raw state name, a bucket
# number is always a valid directory name.
STATE_BUCKETS = 16

NO_FORECAST_MESSAGE = (
    "There is no forecast to show: no usable report lies after the training months."
)
NO_MAP_MESSAGE = "No state matches a region of the map; see the job unmapped_states."


def kpi_summary(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Return the options in the dashboard's state filter, each with its three KPIs."""
    return reports.compute_kpis(
        with_trimmed(load_flagged_reports(spark, data_dir, models), "state")
    )


def top_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    limit: int = reports.TOP_REPORTS,
) -> DataFrame:
    """List the highest-scoring reports, overall and per state."""
    top_reports = reports.get_top_scoring_reports(
        with_trimmed(load_flagged_reports(spark, data_dir, models), "state"), limit
    )
    return (
        load_forecaster(spark, models or data_dir)
        .predict(top_reports)
        .select("selection", "place", *DISPLAY_COLUMNS)
    )


def anomalies_by_state(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Rank the states by their number of flagged reports."""
    return reports.rank_states(
        with_trimmed(load_flagged_reports(spark, data_dir, models), "state")
    )


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
) -> DataFrame:
    """Compute the monthly mean actual and predicted offtake, overall and per state."""
    return reports.aggregate_monthly_forecast(
        with_trimmed(load_holdout_forecast(spark, data_dir, models, cutoff), "state")
    )


def top_risk_districts(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    limit: int = reports.TOP_DISTRICTS,
) -> DataFrame:
    """List the districts with the highest mean score, overall and per state."""
    return reports.get_top_risk_districts(
        with_trimmed(load_scored_reports(spark, data_dir, models), "state"), limit
    )


def district_risk_trend(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Compute each district's year-over-year risk, treating the same code in different states as separate districts."""
    return reports.compute_yearly_district_risk(
        load_latest_scored_reports(spark, data_dir, models)
    )


def anomaly_streaks(
    spark: SparkSession, data_dir: str, *, models: str | None = None, shortest: int = 2
) -> DataFrame:
    """Find the district and commodity series that are anomalous for at least ``shortest`` consecutive months."""
    scores = materialize(
        load_latest_scored_reports(spark, data_dir, models).select(
            *SERIES_MONTH_KEY, "anomaly_score"
        ),
        "slot_scores",
    )
    return find_streaks(flag_above_quantile(scores).where("is_anomaly = 1"), shortest)


def state_risk_map(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Compute the mean score per map region, after resolving state name aliases."""
    state_totals = (
        with_trimmed(load_scored_reports(spark, data_dir, models), "state")
        .groupBy("state")
        .agg(*reports.additive_risk_aggregates())
    )
    region_risk = materialize(
        regions.compute_region_risk(state_totals, *_read_map_tables(spark, data_dir)),
        "region_risk",
    )
    _warn_if_empty(region_risk, NO_MAP_MESSAGE)
    return region_risk


def unmapped_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state names that the map would silently drop, each with the closest region name as a suggestion."""
    aliases, region_names = _read_map_tables(spark, data_dir)
    return regions.with_nearest_region(
        regions.find_unmapped_states(
            read_panel(spark, data_dir), aliases, region_names
        ),
        region_names,
    )


def report_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    size: int = 5_000,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic sample of scored reports that is small enough to browse."""
    scored = with_trimmed(load_scored_reports(spark, data_dir, models), "state")
    return sample_size(
        scored.select("record_id", "state", "district", "month", "anomaly_score"),
        size,
        seed,
    )


def state_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = ALL_STATES,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the final results for all states, then read back the reports for one state (or 'All')."""
    results = _build_trimmed_results(spark, data_dir, models).withColumn(
        "state_bucket", _state_bucket("state")
    )
    stored_results = replace_table(
        results,
        output or new_scratch_path(spark, "results_by_state"),
        partition_by="state_bucket",
    )
    return read_state_reports(stored_results, state)


def read_state_reports(stored_results: DataFrame, state: str) -> DataFrame:
    """Read one state's rows from the ``state_drilldown`` table. Partition pruning limits the scan to its bucket."""
    if state != ALL_STATES:
        target_state = trimmed(lit(state))
        stored_results = stored_results.where(
            (col("state_bucket") == _state_bucket(target_state))
            & (col("state") == target_state)
        )
    return stored_results.select(*DISPLAY_COLUMNS)


def build_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    output: str | None = None,
    results: str | None = None,
    forecast: str | None = None,
    state: str = ALL_STATES,
) -> DataFrame:
    """Write one table per dashboard section from the stored results and forecast, and return the plotted values.

    ``results`` and ``forecast`` are the output paths of scoring and training. If either is omitted, that table is
    first computed with the served models and written under ``output``. Pass ``state`` to filter to a single state.
    """
    output = output or new_scratch_path(spark, "dashboard")
    if results:
        scored = spark.read.parquet(results)
    else:
        scored = replace_table(
            _build_trimmed_results(spark, data_dir, models, ["offtake"]),
            f"{output}/final_results",
        )

    def load_or_build_forecast() -> DataFrame:
        if forecast:
            return spark.read.parquet(forecast)
        if results:
            return forecast_table(
                spark, data_dir, models=models, output=f"{output}/forecast"
            )
        return replace_table(
            split_by_month(scored)[1].select(*FORECAST_COLUMNS), f"{output}/forecast"
        )

    def filter_by_state(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("state", trimmed("state"))
        return rows if state == ALL_STATES else rows.where(col("state") == state)

    def build_monthly_summary() -> DataFrame:
        return materialize(
            filter_by_state(load_or_build_forecast())
            .groupBy("month")
            .agg(*reports.forecast_aggregates()),
            "months",
        )

    agg_exprs = *reports.additive_risk_aggregates(), F.sum("is_anomaly").alias("flags")
    district_totals = (
        filter_by_state(scored).groupBy("state", "district").agg(*agg_exprs)
    )
    summary_tasks = {
        "top": lambda: filter_by_state(scored)
        .orderBy(*reports.highest_score_first())
        .limit(reports.TOP_REPORTS),
        "districts": lambda: materialize(district_totals, "districts"),
        "months": build_monthly_summary,
    }
    sections = _build_sections(
        *run_concurrently(spark, summary_tasks).values(),
        *_read_map_tables(spark, data_dir),
    )
    stored_sections = run_concurrently(
        spark,
        {
            name: partial(replace_table, df, f"{output}/sections/{name}")
            for name, df in sections.items()
        },
    )
    _warn_if_empty(stored_sections["forecast"], NO_FORECAST_MESSAGE)
    _warn_if_empty(stored_sections["map"], NO_MAP_MESSAGE)
    return reduce(
        DataFrame.union,
        [_to_label_value_rows(name, df) for name, df in stored_sections.items()],
    )


def _build_sections(
    top: DataFrame,
    districts: DataFrame,
    months: DataFrame,
    aliases: DataFrame,
    region_names: DataFrame,
) -> dict[str, DataFrame]:
    """Build one DataFrame per dashboard section, with the label in the first column and the value in the second."""
    anomalies = F.sum("flags").alias("anomalies")
    avg_risk = F.sum("risk") / F.sum("records")
    kpis = districts.agg(
        F.sum("records").alias("records"),
        anomalies,
        round_half_even(avg_risk, 2).alias("avg_risk"),
    )
    district_risk = (
        districts.where("district IS NOT NULL")
        .groupBy("district")
        .agg(avg_risk.alias("avg_risk"))
    )
    return {
        "kpi": kpis.fillna(0, ["records", "anomalies"]).unpivot(
            [], kpis.columns, "tile", "figure"
        ),
        "top": top.select(
            "record_id",
            "anomaly_score",
            "state",
            "district",
            "month",
            "is_anomaly",
            "prediction",
        ),
        "state": districts.where("state IS NOT NULL").groupBy("state").agg(anomalies),
        "actual": months.select("month", "mean_offtake"),
        "forecast": months.select("month", "mean_prediction"),
        "district": district_risk.orderBy(*reports.riskiest_district_first()).limit(
            reports.TOP_DISTRICTS
        ),
        "map": regions.compute_region_risk(districts, aliases, region_names).select(
            "region_name", "avg_risk", "records"
        ),
    }


def _to_label_value_rows(section: str, rows: DataFrame) -> DataFrame:
    label_col, value_col, *_ = rows.columns
    return rows.selectExpr(
        f"'{section}' AS section",
        f"string({label_col}) AS label",
        f"double({value_col}) AS value",
    )


def _build_trimmed_results(
    spark: SparkSession, data_dir: str, models: str | None, extra: Sequence[str] = ()
) -> DataFrame:
    usable_reports = with_trimmed(load_usable_reports(spark, data_dir), "state")
    return final_results(
        usable_reports, *load_served_models(spark, models or data_dir), extra=extra
    )


def _read_map_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    shapes = read_table(spark, data_dir, "region_shapes")
    return read_table(spark, data_dir, "state_aliases"), regions.get_region_names(
        shapes
    )


def _state_bucket(state: ColumnOrName) -> Column:
    return pmod(F.hash(state), lit(STATE_BUCKETS))


def _warn_if_empty(rows: DataFrame, message: str) -> None:
    if rows.isEmpty():
        logger.warning(message)
