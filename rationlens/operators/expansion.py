"""Disaggregate annual state totals by district and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from rationlens.domain import (
    AMOUNT_COLUMNS,
    COMMODITIES,
    REPORT_ORDER_COLUMNS,
    LAST_MONTH,
)
from rationlens.functions.calendar import year_from_month, seasonal_factor
from rationlens.operators.dedupe import last_per_key
from rationlens.operators.joins import join_lookup
from rationlens.operators.panel import get_keyed_reports, with_derived_columns
from rationlens.operators.partitioning import compute_partition_count
from rationlens.operators.register import assign_district_codes
from rationlens.sources.scratch import materialize

# Added to the denominator so that the offtake ratio stays finite for near-zero allocations.
ALLOCATION_EPSILON = 1e-6


def expand_to_panel(
    state_years: DataFrame,
    register: DataFrame,
    months: int = LAST_MONTH,
    commodities: Sequence[str] = COMMODITIES,
    split_commodities: bool = False,
) -> DataFrame:
    """Expand state-year totals into one row per registered district, month and commodity, with ratio columns.

    State amounts and household counts are split evenly across districts, and monthly amounts are scaled by the
    seasonal factor. By default, each commodity gets the full monthly amount. With ``split_commodities``, the amount
    is divided across commodities so that twelve months sum to the annual total.
    """
    districts = materialize(assign_district_codes(register), "districts")
    district_counts = districts.groupBy("state").agg(count("*").alias("districts"))
    divisor = col("districts") * (12 * (len(commodities) if split_commodities else 1))
    base_amounts = state_years.join(district_counts, "state").select(
        "state",
        "districts",
        col("year").alias("base_year"),
        *[(col(amount) / divisor).alias(f"base_{amount}") for amount in AMOUNT_COLUMNS],
        (col("hh_total") / col("districts")).try_cast("long").alias("hh_count"),
    )
    base_amounts = materialize(base_amounts, "monthly_bases")

    # Each input row explodes about 1000x, so size partitions by output rows and partition by district, not just state.
    output_row_count = (
        (base_amounts.agg(F.sum("districts")).first()[0] or 0)
        * months
        * len(commodities)
    )
    num_partitions = compute_partition_count(
        register.sparkSession,
        output_row_count,
        fewest_per_task=10_000,
        most_per_task=2_000_000,
    )
    district_years = join_lookup(districts, base_amounts, ["state"]).repartition(
        num_partitions, "state", "district_no", "base_year"
    )

    allocation = col("base_allocation") * seasonal_factor("month")
    monthly_df = district_years.withColumn(
        "month", explode(sequence(lit(1), lit(months)))
    ).select(
        "state",
        "base_year",
        "district",
        "month",
        year_from_month("month").alias("year"),
        allocation.alias("allocation"),
        (
            allocation
            * col("base_offtake")
            / (col("base_allocation") + ALLOCATION_EPSILON)
        ).alias("offtake"),
        "hh_count",
    )
    derived_df = with_derived_columns(monthly_df)
    keys = ["state", "base_year", "district", "month"]
    value_columns = [name for name in derived_df.columns if name not in keys]
    return derived_df.select(
        *keys, explode(lit(list(commodities))).alias("commodity"), *value_columns
    )


def compute_household_weights(reports: DataFrame) -> DataFrame:
    """Return each district's latest positive household count as its ``weight``."""
    order_columns = ["month", *REPORT_ORDER_COLUMNS]
    household_counts = get_keyed_reports(reports.where("hh_count > 0")).select(
        "state", "district", *order_columns, "hh_count"
    )
    latest_counts = last_per_key(household_counts, ["state", "district"], order_columns)
    return latest_counts.select("state", "district", col("hh_count").alias("weight"))


def allocate_by_weight(state_years: DataFrame, weights: DataFrame) -> DataFrame:
    """Split each state-year across its districts by weight and evenly across twelve months, preserving the totals."""
    weights = materialize(weights, "district_weights")
    state_weights = weights.groupBy("state").agg(F.sum("weight").alias("state_weight"))
    state_totals = materialize(
        state_years.select("state", "year", *AMOUNT_COLUMNS).join(
            state_weights, "state"
        ),
        "state_totals",
    )
    return join_lookup(weights, state_totals, ["state"]).select(
        "state",
        "year",
        "district",
        explode(sequence(lit(1), lit(12))).alias("month_of_year"),
        *[
            (col(amount) * col("weight") / col("state_weight") / 12).alias(amount)
            for amount in AMOUNT_COLUMNS
        ],
    )
