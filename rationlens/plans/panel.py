"""Jobs that clean the monthly panel and prepare it for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from rationlens.domain import (
    AMOUNT_COLUMNS,
    CONTEXT_COLUMNS,
    FEATURE_COLUMNS,
    PREDICTOR_COLUMNS,
    RATIO_COLUMNS,
    SAMPLE_FRACTION,
    SEED,
    SERIES_MONTH_KEY,
    TRAINING_CUTOFF,
)
from rationlens.functions.ratios import demand_columns
from rationlens.models.scaling import scaled_name, summarize_features
from rationlens.models.store import save_model_by_role, load_model
from rationlens.operators import panel
from rationlens.operators.partitioning import repartition_scan_if_needed
from rationlens.operators.sampling import sample_fraction
from rationlens.plans.inputs import load_usable_reports
from rationlens.sources.csv_tables import read_csv, write_csv
from rationlens.sources.scratch import new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import REPORT_FIELDS, to_ddl, read_panel, create_small_df

PUBLISHED_SCHEMA = to_ddl(
    {
        "record_id": "bigint",
        **REPORT_FIELDS,
        **dict.fromkeys(RATIO_COLUMNS, "double"),
        "over_withdrawal": "int",
    }
)


def publish_panel_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all reports with their ratios to shared storage as CSV, then read the output back and return it."""
    output = output or new_scratch_path(spark, "panel_csv")
    reports_df = repartition_scan_if_needed(
        read_panel(spark, data_dir).drop("reported_at")
    )
    write_csv(panel.with_derived_columns(reports_df), output)
    return read_csv(spark, output, PUBLISHED_SCHEMA)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive leakage, offtake percentage, offtake per household and the over-withdrawal flag for each report."""
    return panel.with_derived_columns(read_panel(spark, data_dir)).select(
        "record_id", *RATIO_COLUMNS, "over_withdrawal"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year, month of year and seasonal factor from each report's month index, and validate the reported year."""
    return panel.with_calendar(read_panel(spark, data_dir)).select(
        "record_id",
        "derived_year",
        "month_of_year",
        "seasonal_factor",
        "adjusted_allocation",
        "year_agrees",
    )


def panel_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-finite values in each numeric column to show why cleaning drops rows."""
    return panel.profile_numeric_columns(
        read_panel(spark, data_dir),
        ["month", "hh_count", *AMOUNT_COLUMNS, *CONTEXT_COLUMNS],
    )


def latest_slot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected reports, keeping the latest for each district, commodity and month."""
    latest_df = panel.get_latest_reports(
        read_panel(spark, data_dir), AMOUNT_COLUMNS, count("*").alias("versions")
    )
    return latest_df.select(*SERIES_MONTH_KEY, "record_id", *AMOUNT_COLUMNS, "versions")


def model_ready_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature table for training: the usable reports with their demand features."""
    numeric_columns = [
        col(name).cast("double") for name in ("month", "hh_count", *FEATURE_COLUMNS)
    ]
    return (
        load_usable_reports(spark, data_dir)
        .select("record_id", *numeric_columns)
        .withColumns(demand_columns())
    )


def training_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of the usable reports to reduce training cost."""
    sample_df = sample_fraction(load_usable_reports(spark, data_dir), fraction, seed)
    return sample_df.select("record_id", "state", "month", *AMOUNT_COLUMNS)


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Split the usable reports into training and test sets at the cutoff month, then write and summarise both."""
    usable_df = panel.with_trimmed(
        load_usable_reports(spark, data_dir), "state", "district"
    )
    split_label = when(col("month") <= cutoff, "train").otherwise("test")
    split_df = usable_df.select(
        "record_id",
        "state",
        "district",
        "offtake",
        *PREDICTOR_COLUMNS,
        split_label.alias("split")
    )
    written_df = replace_table(
        split_df,
        output or new_scratch_path(spark, "temporal_split"),
        partition_by="split",
    )
    return written_df.groupBy("split").agg(
        count("*").alias("records"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        avg("offtake").alias("mean_offtake"),
        count_distinct("state", "district").alias("districts"),
    )


def fit_feature_scales(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Fit the anomaly feature scaler on all usable reports, save and reload it, and return per-feature statistics."""
    summary = summarize_features(load_usable_reports(spark, data_dir))
    reloaded_scaler = load_model(
        spark, save_model_by_role(spark, summary.scaling, models)
    )
    rows = [
        (name, summary.records, summary.means[name], divisor)
        for name, divisor in reloaded_scaler.divisors.items()
    ]
    return create_small_df(
        spark, rows, "feature string, records bigint, mean_value double, divisor double"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each anomaly feature by its standard deviation over the usable reports."""
    usable_df = load_usable_reports(spark, data_dir)
    scaled_df = summarize_features(usable_df).scaling.apply(usable_df)
    return scaled_df.select(
        "record_id",
        *[col(scaled_name(feature)).alias(feature) for feature in FEATURE_COLUMNS]
    )
