"""Feature drift measurement using the population stability index (PSI).

Bin counts use add-one smoothing so that empty bins have a finite logarithm.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    lit,
    ln,
    posexplode,
    transform,
    zip_with,
)

from rationlens.domain import FEATURE_COLUMNS, LAST_MONTH
from rationlens.functions.calendar import in_month_range
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import count_below
from rationlens.operators.quantiles import Quantile, exact_quantiles
from rationlens.sources.tables import create_small_df

BINS = 10

_DECILES = [Fraction(i, BINS) for i in range(1, BINS)]


@dataclass(frozen=True)
class MonthlyProfile:
    """Per-feature bin edges (``cuts``) from the baseline months, used to measure drift in later months of ``reports``.

    The cuts also carry the baseline bin counts, so a comparison only scans the later months.
    """

    reports: DataFrame
    cuts: Mapping[str, Sequence[Quantile]]

    def records(self, months: range) -> int:
        return int(self._totals(months)[0].sum())

    def worst_drift(self, months: range) -> tuple[str, float]:
        """Return the feature that drifted most from the baseline in ``months``, and its PSI."""
        baseline_counts = _sum_counts_by_feature(
            enumerate(map(_baseline_bin_counts, self.cuts.values()))
        )
        expected, actual = (
            (counts + 1) / (counts[0].sum() + BINS)
            for counts in (baseline_counts, self._totals(months))
        )
        psi_values = ((actual - expected) * np.log(actual / expected)).sum(axis=1)
        return FEATURE_COLUMNS[psi_values.argmax()], float(psi_values.max())

    def _totals(self, months: range) -> np.ndarray:
        period_df = self.reports.where(in_month_range(months)).withColumn(
            "first_month", lit(months.start)
        )
        count_rows = (
            _count_bins(period_df, "first_month", self.cuts).collect()
            if self.cuts
            else []
        )
        return _sum_counts_by_feature((row.position, row.counts) for row in count_rows)


def build_monthly_profile(
    usable_df: DataFrame, baseline_months: range
) -> MonthlyProfile:
    """Build a profile of usable reports from the baseline months onward, binned at approximate baseline deciles."""
    reports_df = usable_df.where(
        in_month_range(range(baseline_months.start, LAST_MONTH + 1))
    )
    cuts = exact_quantiles(
        usable_df.where(in_month_range(baseline_months)),
        FEATURE_COLUMNS,
        _DECILES,
        rank_error=0.5 / BINS,
    )
    return MonthlyProfile(reports_df, cuts)


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period_column: str,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Compute the ``psi`` of ``current_df`` against ``baseline_df`` per feature and integer ``period_column`` value.

    Bin edges are the exact baseline deciles. If the baseline is empty there is nothing to compare with, and the
    result is empty.
    """
    spark = baseline_df.sparkSession
    cuts = exact_quantiles(baseline_df, features, _DECILES)
    if not cuts:
        return create_small_df(
            spark,
            [],
            f"feature string, {period_column} int, records bigint, psi double",
        )
    expected_df = create_small_df(
        spark,
        [
            (position, feature, _baseline_bin_proportions(deciles))
            for position, (feature, deciles) in enumerate(cuts.items())
        ],
        "position int, feature string, base_shares array<double>",
    )
    proportions = transform(
        "counts", lambda count: (count + 1) / (col("records") + BINS)
    )
    terms = zip_with(
        proportions,
        "base_shares",
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda total, term: total + term)
    joined_df = _count_bins(current_df, period_column, cuts).join(
        expected_df, "position"
    )
    return joined_df.select("feature", period_column, "records", psi.alias("psi"))


def _count_bins(
    rows: DataFrame, period_column: str, cuts: Mapping[str, Sequence[Quantile]]
) -> DataFrame:
    """Compute total ``records`` and per-bin ``counts`` for each feature ``position`` and period."""
    bins = {
        feature: count_below([cut.value for cut in deciles], feature)
        for feature, deciles in cuts.items()
    }
    return (
        with_computed_columns(rows, bins)
        .select(period_column, posexplode(array(*cuts)).alias("position", "bin"))
        .groupBy("position", period_column)
        .agg(
            F.count("*").alias("records"),
            array(*[count_if(col("bin") == index) for index in range(BINS)]).alias(
                "counts"
            ),
        )
    )


def _sum_counts_by_feature(counts: Iterable[tuple[int, Sequence[int]]]) -> np.ndarray:
    totals = np.zeros((len(FEATURE_COLUMNS), BINS), np.int64)
    for position, bin_counts in counts:
        totals[position] = bin_counts
    return totals


def _baseline_bin_counts(cuts: Sequence[Quantile]) -> list[int]:
    return [
        upper - lower
        for lower, upper in pairwise(
            [0, *(cut.at_or_below for cut in cuts), cuts[0].records]
        )
    ]


def _baseline_bin_proportions(cuts: Sequence[Quantile]) -> list[float]:
    return [
        (count + 1) / (cuts[0].records + BINS) for count in _baseline_bin_counts(cuts)
    ]
