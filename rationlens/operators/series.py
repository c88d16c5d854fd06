"""Pattern detection and window calculations for monthly time series.

Inputs must have at most one row per series and month, as returned by ``get_latest_reports``. Each window partition
is therefore bounded by the number of calendar months, regardless of how many reports a district submitted.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    first,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    try_divide,
    when,
)

from rationlens.domain import SERIES_KEY, SERIES_MONTH_KEY
from rationlens.functions.numbers import round_half_even
from rationlens.operators.patterns import BULK_RATIO


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("month")


def find_streaks(flagged: DataFrame, min_months: int = 2) -> DataFrame:
    """Find the maximal runs of consecutive flagged months in each series, with their peak score."""
    runs = flagged.withColumn("run", col("month") - row_number().over(_series_window()))
    streaks = runs.groupBy(*SERIES_KEY, "run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count("*").cast("int").alias("month_count"),
        F.max("anomaly_score").alias("peak_score"),
    )
    return streaks.where(col("month_count") >= min_months).drop("run")


def find_gaps(reports: DataFrame) -> DataFrame:
    """Find the gaps between ``covered`` months in each series, and count the unusable reports within each gap."""
    window = _series_window()
    covered = reports.withColumn("filing_no", row_number().over(window)).where(
        "covered"
    )
    gaps = covered.select(
        *SERIES_KEY,
        (lag("month").over(window) + 1).alias("first_month"),
        (col("month") - 1).alias("last_month"),
        (col("month") - lag("month").over(window) - 1).alias("month_count"),
        (col("filing_no") - lag("filing_no").over(window) - 1).alias("filed_unusable"),
    )
    return gaps.where("month_count > 0")


def find_bulk_quarters(amounts: DataFrame) -> DataFrame:
    """Find quarters with zero offtake for two months, then at least ``BULK_RATIO`` times the third's allocation."""
    is_quarter_end = col("month") % 3 == 0
    matches_pattern = when(
        is_quarter_end, try_divide("offtake", "allocation") >= BULK_RATIO
    ).otherwise(col("offtake") == 0)
    quarters = (
        amounts.where((col("allocation") > 0) & matches_pattern)
        .groupBy(
            *SERIES_KEY, (ceil(col("month") / 3) * 3).cast("int").alias("end_month")
        )
        .agg(
            count("*").alias("fitting_months"),
            F.max("offtake").alias("bulk_offtake"),
            F.sum("allocation").alias("quarter_allocation"),
        )
    )
    return quarters.where("fitting_months = 3").drop("fitting_months")


def compute_running_balance(amounts: DataFrame) -> DataFrame:
    """Compute the cumulative undrawn allocation and trailing 12-month offtake percentage per series and month."""
    cumulative_window = _series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing_window = _series_window().rangeBetween(-11, Window.currentRow)
    offtake_sum, allocation_sum = (
        round_half_even(F.sum(column).over(trailing_window), 3)
        for column in ("offtake", "allocation")
    )
    return amounts.select(
        *SERIES_MONTH_KEY,
        round_half_even(
            F.sum(col("allocation") - col("offtake")).over(cumulative_window), 3
        ).alias("balance"),
        count("*").over(trailing_window).cast("int").alias("trailing_months"),
        (try_divide(offtake_sum, allocation_sum) * 100).alias("trailing_offtake_pct"),
    )


def with_prior_year_value(
    reports: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add the series' value of ``input_col`` from exactly 12 months earlier, or null if that month has no row."""
    return reports.withColumn(
        output_col, first(input_col).over(_series_window().rangeBetween(-12, -12))
    )


def build_next_year_features(reports: DataFrame, last_month: int) -> DataFrame:
    """Build feature rows for the 12 months after ``last_month``, for each series that reported in the trailing 12.

    Each row has the series' latest household count and its mean price index, rainfall and offtake over that period.
    """
    trailing_stats = (
        reports.where(col("month").between(last_month - 11, last_month))
        .groupBy(*SERIES_KEY)
        .agg(
            max_by("hh_count", "month").alias("hh_count"),
            avg("price_index").alias("price_index"),
            avg("rainfall").alias("rainfall"),
            avg("offtake").alias("recent_offtake"),
        )
    )
    future_months = explode(sequence(lit(last_month + 1), lit(last_month + 12))).alias(
        "month"
    )
    return trailing_stats.select(
        *SERIES_KEY, future_months, *trailing_stats.columns[len(SERIES_KEY) :]
    )
