"""Feature scaling for anomaly detection."""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    stddev_samp,
    when,
)

from rationlens.domain import FEATURE_COLUMNS
from rationlens.functions.numbers import double_literal, finite_or_null, null_to_nan

_DOWNSCALE_FACTOR = 2.0**600


def scaled_name(feature: str) -> str:
    return f"scaled_{feature}"


@dataclass(frozen=True)
class Scaling:
    """Divides each feature by its divisor, without centring. A divisor of 0 disables the feature."""

    divisors: Mapping[str, float]

    @property
    def columns(self) -> list[str]:
        return [scaled_name(feature) for feature in self.divisors]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the scaled feature columns listed in ``columns``."""
        scaled_columns = {
            scaled_name(feature): null_to_nan(
                f"`{feature}` / {double_literal(divisor)}" if divisor else "0D"
            )
            for feature, divisor in self.divisors.items()
        }
        return df.withColumns(scaled_columns)


@dataclass(frozen=True)
class FeatureSummary:
    records: int
    means: Mapping[str, float | None]
    scaling: Scaling

    @property
    def total_cost(self) -> float:
        """The total sum of squares of the scaled rows about their mean: n - 1 per non-constant feature."""
        return float(
            sum(
                self.records - 1
                for divisor in self.scaling.divisors.values()
                if divisor
            )
        )


def fitted_divisor(feature: str) -> Column:
    """Return an aggregate expression for the sample standard deviation, exactly 0 for a constant feature.

    If squaring large values overflows, it is computed from values downscaled by a power of two.
    """
    stddev = finite_or_null(stddev_samp(feature))
    downscaled_stddev = stddev_samp(col(feature) / _DOWNSCALE_FACTOR)
    rescaled_stddev = least(
        downscaled_stddev * _DOWNSCALE_FACTOR, lit(sys.float_info.max)
    )
    return when(
        F.min(feature) < F.max(feature), coalesce(stddev, rescaled_stddev)
    ).otherwise(0.0)


def summarize_features(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> FeatureSummary:
    """Compute the row count, feature means and scaling in a single pass."""
    row_count, means, divisors = df.agg(
        count("*"), array(*map(avg, features)), array(*map(fitted_divisor, features))
    ).first()
    return FeatureSummary(
        row_count, dict(zip(features, means)), Scaling(dict(zip(features, divisors)))
    )
