"""Classify known fraud patterns by rule, and inject synthetic fraud to evaluate detectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from rationlens.domain import AMOUNT_COLUMNS, FRAUD_TYPES, SEED
from rationlens.functions.draws import keyed_uniform
from rationlens.functions.numbers import all_finite

# Offtake-to-allocation ratios for each pattern. The ghost pattern has zero offtake except in a quarter's last month.
OVER_WITHDRAWAL_RANGE = (1.1, 1.5)
DIVERSION_RANGE = (0.2, 0.5)
GHOST_FACTOR = 1.8

# Ratios at or above this threshold count as bulk withdrawals rather than over-withdrawals.
BULK_RATIO = OVER_WITHDRAWAL_RANGE[1]

# Fraction of reports with a fraud pattern.
FRAUD_RATE = 0.07


def with_pattern(reports: DataFrame) -> DataFrame:
    """Add the offtake-to-allocation ``ratio`` and the matching ``pattern``, which is 'unknown' for invalid amounts."""
    has_valid_amounts = (
        all_finite(AMOUNT_COLUMNS) & (col("allocation") > 0) & (col("offtake") >= 0)
    )
    ratio = col("ratio")
    pattern = (
        when(ratio.isNull(), "unknown")
        .when((ratio == 0) | (ratio >= BULK_RATIO), "ghost")
        .when(ratio >= OVER_WITHDRAWAL_RANGE[0], "over_withdrawal")
        .when(ratio <= DIVERSION_RANGE[1], "diversion")
        .otherwise("none")
    )
    reports_with_ratio = reports.withColumn(
        "ratio", when(has_valid_amounts, try_divide("offtake", "allocation"))
    )
    return reports_with_ratio.withColumn("pattern", pattern)


def plant_patterns(
    reports: DataFrame, rate: float = FRAUD_RATE, seed: int = SEED
) -> DataFrame:
    """Inject fraud into a deterministic sample of the valid reports, setting ``pattern`` and overwriting ``offtake``."""

    def sample_uniform(purpose: str) -> Column:
        return keyed_uniform("record_id", seed, purpose)

    def sample_offtake(min_ratio: float, max_ratio: float) -> Column:
        return col("allocation") * (
            min_ratio + (max_ratio - min_ratio) * sample_uniform("pattern_size")
        )

    sampled_pattern = lit(list(FRAUD_TYPES))[
        (sample_uniform("pattern_kind") * len(FRAUD_TYPES)).cast("int")
    ]
    pattern = col("pattern")
    offtake = (
        when(pattern == "none", col("offtake"))
        .when(pattern == "over_withdrawal", sample_offtake(*OVER_WITHDRAWAL_RANGE))
        .when(pattern == "diversion", sample_offtake(*DIVERSION_RANGE))
        .when(col("month") % 3 == 0, col("allocation") * GHOST_FACTOR)
        .otherwise(0.0)
    )
    valid_df = reports.where(
        col("month").isNotNull() & all_finite(AMOUNT_COLUMNS) & (col("allocation") > 0)
    )
    labeled_df = valid_df.withColumn(
        "pattern",
        when(sample_uniform("pattern_mark") < rate, sampled_pattern).otherwise("none"),
    )
    return labeled_df.withColumn("offtake", offtake)
