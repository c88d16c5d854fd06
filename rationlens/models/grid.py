"""Aggregate any number of training reports into a bounded grid of quantile bins.

A tree only compares predictors with a few candidate thresholds, and under squared error it only needs the count and
mean offtake on each side of a split. Reports with the same bin for every predictor can therefore be replaced by one
weighted cell. No report is dropped, but the hundred boosting passes scan at most 32^4 cells.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from rationlens.domain import PREDICTOR_COLUMNS
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import count_below
from rationlens.operators.quantiles import exact_quantiles

# Bins per predictor, matching what MLlib's trees would use on the raw values.
BINS = 32


@dataclass(frozen=True)
class BinGrid:
    """Ascending cut points per predictor, fitted on ``records`` rows. A value's bin is the number of cuts below it."""

    cuts: Mapping[str, Sequence[float]]
    records: int

    @property
    def columns(self) -> list[str]:
        return [f"{predictor}_bin" for predictor in self.cuts]

    @property
    def cell(self) -> Column:
        """The cell ID: bin indices encoded in base ``BINS``, with the first predictor as the least significant digit."""
        return sum(
            col(bin_col) * BINS**index for index, bin_col in enumerate(self.columns)
        )

    def upper_edge(self, predictor: str, bin_index: float) -> float:
        """Return the inclusive upper bound of the predictor's bin at ``bin_index``."""
        return self.cuts[predictor][int(bin_index)]

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add a bin index column for each predictor, named as in ``columns``."""
        for bin_col, (predictor, cut_points) in zip(
            self.columns, self.cuts.items(), strict=True
        ):
            df = with_computed_columns(
                df, {bin_col: count_below(cut_points, predictor)}
            )
        return df

    def cells(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per non-empty ``cell``, with its bins, ``records`` count and mean ``offtake``."""
        grouped = self.with_bins(df).groupBy(self.columns)
        cells_df = grouped.agg(
            count("*").alias("records"), avg("offtake").alias("offtake")
        )
        return cells_df.withColumn("cell", self.cell)


def fit_bin_grid(
    df: DataFrame, predictors: Sequence[str] = PREDICTOR_COLUMNS
) -> BinGrid | None:
    """Fit roughly equal-frequency bins for each predictor on valid rows. Return None for empty input."""
    probabilities = [Fraction(index, BINS) for index in range(1, BINS)]
    quantiles = exact_quantiles(df, predictors, probabilities, rank_error=1 / BINS)
    if not quantiles:
        return None
    cuts = {
        predictor: sorted({quantile.value for quantile in quantiles[predictor]})
        for predictor in predictors
    }
    return BinGrid(cuts, quantiles[predictors[0]][0].records)
