"""Jobs that detect leakage and misuse directly from the reported values, without a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rationlens.domain import AMOUNT_COLUMNS, SEED, SERIES_MONTH_KEY
from rationlens.functions.ratios import ratio_columns
from rationlens.operators import leakage, patterns, series
from rationlens.operators.panel import (
    is_usable,
    get_latest_amounts,
    get_latest_reports,
    with_ratios,
)
from rationlens.plans.inputs import load_usable_reports
from rationlens.sources.scratch import materialize
from rationlens.sources.tables import read_panel


def leakage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate allocation, offtake and leakage by state, year and commodity, with subtotals and a grand total."""
    return leakage.rollup_totals(get_latest_amounts(read_panel(spark, data_dir)))


def approx_leakage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate leakage percentiles for each state, commodity and year."""
    return leakage.estimate_leakage_percentiles(load_usable_reports(spark, data_dir))


def approx_districts_overdrawing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of districts with over-withdrawals, per month and over the trailing year."""
    return leakage.count_overdrawing_districts(read_panel(spark, data_dir))


def unlifted_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' running balance of undrawn rations and its trailing twelve-month offtake percentage."""
    return series.compute_running_balance(
        get_latest_amounts(read_panel(spark, data_dir))
    )


def ghost_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the ``ghost`` pattern: two months of zero offtake followed by a bulk withdrawal at quarter end."""
    return series.find_bulk_quarters(get_latest_amounts(read_panel(spark, data_dir)))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series: month ranges that have no usable report and are therefore not scored."""
    reports_df = with_ratios(read_panel(spark, data_dir)).withColumn(
        "covered", is_usable()
    )
    return series.find_gaps(
        get_latest_reports(reports_df, ["covered"]).select(*SERIES_MONTH_KEY, "covered")
    )


def classify_offtake_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each report with a misuse pattern based on its offtake-to-allocation ratio."""
    return patterns.with_pattern(read_panel(spark, data_dir)).select(
        "record_id", "ratio", "pattern"
    )


def pattern_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate rule-based patterns against audit labels to show which fraud types the ratio alone detects."""
    audited_df = patterns.with_pattern(
        read_panel(spark, data_dir).where("fraud_type IS NOT NULL")
    )
    counts_df = audited_df.groupBy("fraud_type", "pattern").agg(
        count("*").alias("records")
    )
    return counts_df.withColumn(
        "share_of_finding",
        expr("records / sum(records) OVER (PARTITION BY fraud_type)"),
    )


def tonnes_at_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the affected tonnes by state, year and misuse pattern to show where an audit could recover the most."""
    return leakage.sum_tonnes_by_pattern(
        get_latest_amounts(read_panel(spark, data_dir))
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much corrections changed each state's reported values and how many over-withdrawals they cleared."""
    return leakage.summarize_corrections(read_panel(spark, data_dir))


def peer_outliers(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Find reports whose offtake percentage is an outlier relative to other reports for the same state and month.

    Unlike the anomaly score, this does not penalise a district for a statewide shift such as a shortage or flood.
    """
    offtake_pct = ratio_columns()["offtake_pct"].alias("offtake_pct")
    offtake_pct_df = materialize(
        get_latest_amounts(read_panel(spark, data_dir))
        .select(*SERIES_MONTH_KEY, offtake_pct)
        .dropna(),
        "shares",
    )
    return leakage.with_peer_deviation(offtake_pct_df).where(
        F.abs("deviations") > deviations
    )


def inject_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = patterns.FRAUD_RATE,
    seed: int = SEED
) -> DataFrame:
    """Inject known misuse patterns into a reproducible sample of the reports for testing a detector."""
    injected_df = patterns.plant_patterns(read_panel(spark, data_dir), rate, seed)
    return injected_df.select("record_id", "month", *AMOUNT_COLUMNS, "pattern")
