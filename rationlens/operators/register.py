"""Build the district register and compare it with the districts that submit reports."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from rationlens.domain import LAST_MONTH
from rationlens.functions.text import district_code
from rationlens.operators.joins import join_lookup
from rationlens.operators.panel import get_keyed_reports, with_trimmed
from rationlens.sources.scratch import materialize


def build_uniform_register(states: DataFrame, districts_per_state: int) -> DataFrame:
    """Build a register with a fixed number of districts per state, for planning when no real register exists."""
    district_numbers = sequence(lit(1), lit(districts_per_state), lit(1)).cast(
        "array<bigint>"
    )
    return (
        states.select("state")
        .distinct()
        .withColumn("district_no", explode(district_numbers))
    )


def assign_district_codes(register: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate register entries, and add each entry's code as ``district``."""
    entries = register.select("state", "district_no").dropna().distinct()
    return entries.withColumn("district", district_code("state", "district_no"))


def with_state_count_per_code(districts: DataFrame) -> DataFrame:
    """Add the number of states sharing each district code to the output of ``assign_district_codes``."""
    districts = materialize(districts, "districts")
    state_counts = districts.groupBy("district").agg(count("*").alias("states_sharing"))
    return join_lookup(districts, state_counts, ["district"])


def compute_register_coverage(register: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the ``status``, reported month count and last month of every registered or reporting district."""
    entries = with_trimmed(register, "state").where(
        "state <> '' AND district_no IS NOT NULL"
    )
    registered = entries.select(
        "state", district_code("state", "district_no").alias("district")
    )
    combined = (
        get_keyed_reports(reports)
        .select("state", "district", "month")
        .unionByName(registered, True)
    )
    districts = combined.groupBy("state", "district").agg(
        bool_or(col("month").isNull()).alias("registered"),
        _count_distinct_months().alias("months_reported"),
        F.max("month").alias("last_month"),
    )
    status = when(~col("registered"), "unregistered").when(
        col("months_reported") > 0, "reporting"
    )
    return districts.select(
        "state",
        "district",
        status.otherwise("silent").alias("status"),
        "months_reported",
        "last_month",
    )


def _count_distinct_months() -> Column:
    """Count distinct calendar months using a bitmap, avoiding the second shuffle of ``count_distinct``."""
    bit_counts = (
        expr(
            f"bit_count(bit_or(if(month div 64 = {word_index}, shiftleft(1L, month % 64), 0L)))"
        )
        for word_index in range(LAST_MONTH // 64 + 1)
    )
    return reduce(add, bit_counts).cast("long")
