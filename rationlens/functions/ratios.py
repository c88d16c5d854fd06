"""Metrics derived from a report's ``allocation``, ``offtake`` and ``hh_count``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, try_divide

from rationlens.functions.numbers import finite_or_null, round_half_even


def ratio_columns() -> dict[str, Column]:
    """Return expressions for leakage and offtake as percentages of allocation, and offtake per household in kg.

    Each is null unless its inputs and result are finite, so division by zero also yields null.
    """
    allocation = finite_or_null("allocation")
    offtake = col("offtake")
    households = finite_or_null("hh_count")
    return {
        "leakage_pct": finite_or_null(
            round_half_even(try_divide(allocation - offtake, allocation) * 100, 2)
        ),
        "offtake_pct": finite_or_null(
            round_half_even(try_divide(offtake, allocation) * 100, 2)
        ),
        "per_hh_offtake": finite_or_null(
            round_half_even(try_divide(offtake, households) * 1000, 4)
        ),
    }


def is_overdrawn(
    allocation_col: str = "allocation", offtake_col: str = "offtake"
) -> Column:
    """Check whether offtake exceeds allocation. Return false if either value is null or NaN."""
    return coalesce(
        (col(offtake_col) > col(allocation_col)) & ~isnan(offtake_col), lit(False)
    )


def demand_columns() -> dict[str, Column]:
    """Return expressions for leakage as a fraction and offtake per household in tonnes."""
    return {
        "leakage_ratio": col("leakage_pct") / 100,
        "demand_pressure": try_divide("offtake", "hh_count"),
    }
