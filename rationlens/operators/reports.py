"""Aggregations for the dashboard tables.

Inputs are scored reports with trimmed state names. Results cover every option in the dashboard's state filter at
once: a ``selection`` is either 'All' or a single state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lit,
    when,
)

from rationlens.domain import ALL_STATES
from rationlens.functions.calendar import year_from_month
from rationlens.functions.numbers import round_half_even
from rationlens.operators.ranking import top_n_per_group, with_row_number

TOP_REPORTS = 20
TOP_DISTRICTS = 10


def explode_selections(df: DataFrame) -> DataFrame:
    """Emit each row once for the 'All' selection and once for its state, if it has one."""
    all_states = lit(ALL_STATES)
    selections = when(col("state") != ALL_STATES, array(all_states, "state")).otherwise(
        array(all_states)
    )
    return df.withColumn("selection", explode(selections))


def risk_aggregates() -> list[Column]:
    """Return aggregate expressions for the report count, anomaly count and mean score of all reports."""
    return [
        count("*").alias("records"),
        count_if(col("is_anomaly") == 1).alias("anomalies"),
        avg("anomaly_score").alias("avg_risk"),
    ]


def additive_risk_aggregates() -> list[Column]:
    """Return aggregate expressions for the report count and score sum, which can be rolled up further."""
    return [count("*").alias("records"), F.sum("anomaly_score").alias("risk")]


def kpi_aggregates() -> list[Column]:
    """Return ``risk_aggregates`` for the dashboard's three KPI tiles, with the mean score rounded."""
    records, anomalies, avg_risk = risk_aggregates()
    return [records, anomalies, round_half_even(avg_risk, 2).alias("avg_risk")]


def forecast_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean actual and predicted offtake in the monthly chart."""
    return [
        avg("offtake").alias("mean_offtake"),
        avg("prediction").alias("mean_prediction"),
    ]


def highest_score_first() -> list[Column]:
    return [desc("anomaly_score"), asc("record_id")]


def riskiest_district_first() -> list[Column]:
    return [desc("avg_risk"), asc("district")]


def compute_kpis(results: DataFrame) -> DataFrame:
    """Compute the KPIs per selection. ``list_order`` puts 'All' at 0, followed by the states alphabetically."""
    kpis = explode_selections(results).groupBy("selection").agg(*kpi_aggregates())
    ranked = with_row_number(kpis, [col("selection") != ALL_STATES, "selection"])
    return ranked.select(
        "selection",
        (col("place") - 1).cast("int").alias("list_order"),
        *kpis.columns[1:]
    )


def build_overview(results: DataFrame, forecast: DataFrame) -> DataFrame:
    """Join each selection's ``risk_aggregates`` with its forecast row count and means, where available."""
    risk_stats = (
        explode_selections(results).groupBy("selection").agg(*risk_aggregates())
    )
    forecast_stats = (
        explode_selections(forecast)
        .groupBy("selection")
        .agg(count("*").alias("forecast_rows"), *forecast_aggregates())
    )
    return risk_stats.join(forecast_stats, "selection", "left").fillna(
        0, ["forecast_rows"]
    )


def get_top_scoring_reports(results: DataFrame, limit: int = TOP_REPORTS) -> DataFrame:
    """Return the highest-scoring reports per selection. The top N for 'All' is derived from the per-state top N."""
    top_per_state = top_n_per_group(results, ["state"], highest_score_first(), limit)
    return top_n_per_group(
        explode_selections(top_per_state), ["selection"], highest_score_first(), limit
    )


def rank_states(results: DataFrame) -> DataFrame:
    """Rank states by anomaly count in descending order."""
    state_stats = (
        results.where("state IS NOT NULL")
        .groupBy("state")
        .agg(
            F.sum("is_anomaly").alias("anomalies"),
            avg("is_anomaly").alias("anomaly_rate"),
        )
    )
    return with_row_number(state_stats, [desc("anomalies"), "state"]).withColumn(
        "place", col("place").cast("int")
    )


def aggregate_monthly_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the mean actual and predicted offtake per selection and month."""
    return (
        explode_selections(forecast)
        .groupBy("selection", "month")
        .agg(count("*").alias("records"), *forecast_aggregates())
    )


def get_top_risk_districts(results: DataFrame, limit: int = TOP_DISTRICTS) -> DataFrame:
    """Return the district codes with the highest mean score per selection. 'All' combines states that share a code."""
    district_risk = (
        explode_selections(results.where("district IS NOT NULL"))
        .groupBy("selection", "district")
        .agg(count("*").alias("records"), avg("anomaly_score").alias("avg_risk"))
    )
    top_districts = top_n_per_group(
        district_risk, ["selection"], riskiest_district_first(), limit
    )
    return top_districts.select("selection", "place", "district", "records", "avg_risk")


def compute_yearly_district_risk(scored_reports: DataFrame) -> DataFrame:
    """Compute each district's yearly mean score, with its prior-year mean and its rank among all districts."""
    yearly_risk = scored_reports.groupBy(
        "state", "district", year_from_month("month").alias("year")
    ).agg(count("*").alias("records"), avg("anomaly_score").alias("avg_risk"))
    prior_year_window = (
        Window.partitionBy("state", "district").orderBy("year").rangeBetween(-1, -1)
    )
    trend = yearly_risk.withColumn(
        "previous_risk", first("avg_risk").over(prior_year_window)
    )
    ranked = with_row_number(
        trend, [desc("avg_risk"), "state", "district"], keys=["year"]
    )
    return ranked.withColumn("place", col("place").cast("int"))
