"""Clean the monthly panel: derive ratios, filter out unusable rows and deduplicate by series-month key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, isnan, posexplode, when

from rationlens.domain import (
    AMOUNT_COLUMNS,
    MEASURE_COLUMNS,
    REPORT_ORDER_COLUMNS,
    RATIO_COLUMNS,
    SERIES_KEY,
    SERIES_MONTH_KEY,
    TRAINING_CUTOFF,
)
from rationlens.functions.calendar import (
    year_from_month,
    is_valid_month,
    month_of_year,
    seasonal_factor,
)
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import INFINITY, all_finite, finite_or_null
from rationlens.functions.ratios import is_overdrawn, ratio_columns
from rationlens.functions.text import trimmed
from rationlens.operators.dedupe import last_per_key
from rationlens.sources.tables import create_small_df


def with_trimmed(df: DataFrame, *columns: str) -> DataFrame:
    return with_computed_columns(df, {name: trimmed(name) for name in columns})


def with_ratios(reports: DataFrame) -> DataFrame:
    return with_computed_columns(reports, ratio_columns())


def with_derived_columns(reports: DataFrame) -> DataFrame:
    """Add the three ratios and the ``over_withdrawal`` flag to match the published panel schema."""
    return reports.withColumns(
        {**ratio_columns(), "over_withdrawal": is_overdrawn().cast("int")}
    )


def is_usable() -> Column:
    """Check that a report with ratio columns is valid model input: a non-null month and finite measures and ratios."""
    return col("month").isNotNull() & all_finite((*MEASURE_COLUMNS, *RATIO_COLUMNS))


def get_usable_reports(reports: DataFrame) -> DataFrame:
    """Add ratios and keep the reports that are valid model input. Strings, labels and duplicates are not checked."""
    return with_ratios(reports).where(is_usable())


def split_by_month(
    df: DataFrame, cutoff: int = TRAINING_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set, up to and including the cutoff month, and a holdout set after it."""
    return df.where(col("month") <= cutoff), df.where(col("month") > cutoff)


def get_keyed_reports(reports: DataFrame) -> DataFrame:
    """The reports that name a state, district, commodity and calendar month, with those names trimmed."""
    has_series_key = " AND ".join(f"{name} <> ''" for name in SERIES_KEY)
    return with_trimmed(reports.where(is_valid_month("month")), *SERIES_KEY).where(
        has_series_key
    )


def get_latest_reports(
    reports: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest report for each series-month, with ``columns`` and any per-key ``aggregates``.

    Measures are not validated. Unused columns are pruned before the shuffle.
    """
    return last_per_key(
        get_keyed_reports(reports).select(
            *SERIES_MONTH_KEY, *REPORT_ORDER_COLUMNS, *columns
        ),
        SERIES_MONTH_KEY,
        REPORT_ORDER_COLUMNS,
        *aggregates,
    )


def get_latest_amounts(reports: DataFrame) -> DataFrame:
    """Return the latest report for each series-month if its allocation and offtake are both finite."""
    return get_latest_reports(reports, AMOUNT_COLUMNS).where(all_finite(AMOUNT_COLUMNS))


def get_latest_usable_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each series-month if it is usable, without falling back to earlier versions."""
    return get_usable_reports(get_latest_reports(reports, MEASURE_COLUMNS))


def with_calendar(reports: DataFrame) -> DataFrame:
    """Add calendar and seasonal columns derived from the month index. All are null if the month is invalid."""
    month = when(is_valid_month("month"), col("month"))
    return reports.withColumns(
        {
            "derived_year": year_from_month(month),
            "month_of_year": month_of_year(month),
            "seasonal_factor": seasonal_factor(month),
            "adjusted_allocation": finite_or_null("allocation")
            / seasonal_factor(month),
            "year_agrees": when(
                month.isNotNull(), col("year").eqNullSafe(year_from_month(month))
            ),
        }
    )


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with data quality counts and the finite min and max, using a single scan."""
    values = array(*[col(name).cast("double") for name in columns])
    value = col("value")
    finite_value = finite_or_null("value")
    count_conditions = {
        "null_count": value.isNull(),
        "nan_count": isnan(value),
        "infinite_count": F.abs(value) == INFINITY,
        "finite_count": finite_value.isNotNull(),
        "zero_count": finite_value == 0,
        "negative_count": finite_value < 0,
    }
    profiles = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.min(finite_value).alias("lowest"),
            F.max(finite_value).alias("highest"),
        )
    )
    column_names_df = create_small_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        column_names_df.join(profiles, "position", "left")
        .drop("position")
        .fillna(0, list(count_conditions))
    )
