"""District and household jobs: register checks and allocation of state totals to districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from rationlens.domain import LAST_MONTH
from rationlens.functions.calendar import year_from_month
from rationlens.functions.numbers import is_finite
from rationlens.operators import register
from rationlens.operators.expansion import (
    expand_to_panel,
    compute_household_weights,
    allocate_by_weight,
)
from rationlens.operators.households import with_households
from rationlens.operators.panel import get_latest_reports
from rationlens.plans.returns import first_return_per_state_year, prepare_state_years
from rationlens.sources.csv_tables import read_csv, write_csv
from rationlens.sources.scratch import new_scratch_path
from rationlens.sources.tables import read_panel, read_table


def district_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a code to each registered district and count the states that share each code."""
    return register.with_state_count_per_code(
        register.assign_district_codes(read_table(spark, data_dir, "district_register"))
    )


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the district register with the panel to identify non-reporting and unregistered districts."""
    return register.compute_register_coverage(
        read_table(spark, data_dir, "district_register"), read_panel(spark, data_dir)
    )


def build_monthly_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    months: int = LAST_MONTH,
    districts_per_state: int | None = None,
    split_commodities: bool = False,
    compression: str = "gzip",
) -> DataFrame:
    """Expand the yearly returns into a seasonal panel of districts, months and commodities, and write it as CSV.

    Districts come from the register unless ``districts_per_state`` is set, which generates that many for each state.
    The files are large and repetitive, so they are compressed by default; set ``compression`` to "none" for plain text.
    """
    state_years_df = prepare_state_years(spark, data_dir)
    if districts_per_state is None:
        districts_df = read_table(spark, data_dir, "district_register")
    else:
        districts_df = register.build_uniform_register(
            state_years_df, districts_per_state
        )
    panel_df = expand_to_panel(
        state_years_df, districts_df, months, split_commodities=split_commodities
    )
    output = output or new_scratch_path(spark, "monthly_panel")
    write_csv(panel_df, output, compression)
    return read_csv(spark, output, panel_df.schema)


def spread_totals_by_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate yearly state totals to districts in proportion to household count, split evenly across months."""
    weights_df = compute_household_weights(read_panel(spark, data_dir))
    return allocate_by_weight(first_return_per_state_year(spark, data_dir), weights_df)


def offtake_per_surveyed_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offtake per household by state, year and commodity, flagging use of the default household count."""
    offtake_df = (
        get_latest_reports(read_panel(spark, data_dir), ["offtake"])
        .where(is_finite("offtake"))
        .groupBy("state", year_from_month("month").alias("year"), "commodity")
        .agg(F.sum("offtake").alias("offtake"))
    )
    enriched_df = with_households(
        offtake_df, read_table(spark, data_dir, "household_sheet")
    )
    return enriched_df.withColumn(
        "per_hh_offtake", try_divide("offtake", "hh_total") * 1000
    )
