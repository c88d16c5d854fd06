"""Compute exact quantiles at scale without a global sort or collecting the rows.

The q-quantile of n values is the value at ascending rank ceil(q * n). The first pass builds a log-scale histogram to
locate the bin containing that rank. Each later pass refines only that bin, using finer bins or, once few rows remain,
one bin per distinct value. Every pass is an aggregation with a bounded number of bins, and equal values share a bin,
so neither data volume nor skew overloads a task. Millions of rows take two passes and a trillion take four. Nulls
and NaN are ignored.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import cached, materialize

# Accuracy for ``percentile_approx`` when an estimate is sufficient. Gives a relative rank error of at most 0.1%.
SKETCH_ACCURACY = 1_000

# Resolution r uses 2**r bins per doubling of the value. None gives every distinct value its own bin.
_RESOLUTIONS = (7, 18, 29, 40, None)

# Bins with at most this many rows skip the remaining resolutions and are grouped by exact value.
_FEW_ROWS = 4096


@dataclass(frozen=True)
class Quantile:
    value: float
    at_or_below: int
    records: int


@dataclass(frozen=True)
class _QuantileSearch:
    """Search state for one quantile: the bin containing the target rank and the number of values below that bin."""

    column: int
    rank: int
    records: int
    below: int = 0
    bin: Row | None = None


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[Fraction],
    rank_error: float = 0.0,
) -> dict[str, list[Quantile]]:
    """Compute quantiles for several columns in shared passes. Columns with no valid values are omitted.

    With a nonzero ``rank_error``, the search may stop early at a value whose rank exceeds the target by at most that
    fraction of the row count. This rarely needs a second pass, so the input is not cached. In either case, the result
    is independent of row order and partitioning.
    """
    cache_context = nullcontext if rank_error else cached
    with cache_context(
        rows.select([col(name).cast("double") for name in columns])
    ) as projected_df:
        values_df = projected_df.select(
            posexplode(array(*columns)).alias("column", "_value")
        ).where(_is_comparable())
        resolution = _RESOLUTIONS[0]
        bins = _collect_bins(values_df.withColumn("_parent", lit(None)), resolution)
        row_counts = {
            column: sum(row.records for row in column_bins)
            for (column, _), column_bins in bins.items()
        }
        searches = [
            _narrow_search(
                _QuantileSearch(
                    column, max(1, math.ceil(fraction * row_count)), row_count
                ),
                bins[column, None],
            )
            for column, row_count in sorted(row_counts.items())
            for fraction in fractions
        ]
        while pending_searches := [
            search for search in searches if not _has_converged(search, rank_error)
        ]:
            candidates_df = values_df.withColumn("_parent", _bin(resolution)).where(
                _build_bin_filter(pending_searches)
            )
            resolution = _next_resolution(
                resolution, max(search.bin.records for search in pending_searches)
            )
            bins = _collect_bins(candidates_df, resolution)
            searches = [
                (
                    _narrow_search(search, bins[search.column, search.bin["_bin"]])
                    if search in pending_searches
                    else search
                )
                for search in searches
            ]
    quantiles_by_column = defaultdict(list)
    for search in searches:
        quantile = Quantile(
            search.bin.highest, search.below + search.bin.records, search.records
        )
        quantiles_by_column[columns[search.column]].append(quantile)
    return dict(quantiles_by_column)


def exact_quantile(
    rows: DataFrame, column: str, fraction: Fraction, rank_error: float = 0.0
) -> float | None:
    """Return a single quantile of a column, or None if the column has no valid values."""
    quantiles_by_column = exact_quantiles(rows, [column], [fraction], rank_error)
    return quantiles_by_column[column][0].value if quantiles_by_column else None


def exact_group_quantile(
    rows: DataFrame, keys: Sequence[str], column: str, fraction: Fraction
) -> DataFrame:
    """Compute the exact ``quantile`` per group, for any number and size of groups. The input is read once per pass."""
    values_df = rows.select(*keys, col(column).cast("double").alias("_value")).where(
        _is_comparable()
    )
    group_window = Window.partitionBy(*keys)
    count_below = F.sum("records").over(group_window.orderBy("lowest")) - col("records")
    numerator, denominator = fraction.as_integer_ratio()

    resolution = _RESOLUTIONS[0]
    bins = _count_bins(values_df, keys, resolution).withColumn(
        "_rank", F.sum("records").over(group_window)
    )
    bins = bins.withColumn(
        "_rank",
        expr(
            f"greatest(1, (_rank * {numerator} + {denominator - 1}) div {denominator})"
        ),
    )
    results = []
    while True:
        ranked_bins = bins.withColumn("_rank", col("_rank") - count_below)
        target_bins = materialize(
            ranked_bins.where("_rank BETWEEN 1 AND records"), "quantile_bins"
        )
        results.append(
            target_bins.where("lowest = highest").select(
                *keys, col("highest").alias("quantile")
            )
        )
        pending_bins = target_bins.where("lowest < highest")
        max_bin_size = resolution and pending_bins.agg(F.max("records")).first()[0]
        if not max_bin_size:
            return reduce(DataFrame.unionByName, results)
        parent_bins = pending_bins.select(*keys, col("_bin").alias("_parent"), "_rank")
        candidates_df = join_lookup(
            values_df.withColumn("_parent", _bin(resolution)),
            parent_bins,
            [*keys, "_parent"],
        )
        resolution = _next_resolution(resolution, max_bin_size)
        bins = _count_bins(candidates_df, [*keys, "_rank"], resolution)


def _is_comparable() -> Column:
    return expr("_value IS NOT NULL AND NOT isnan(_value)")


def _bin(resolution: int | None) -> Column:
    """Return a bin ID that is non-decreasing in the value. The base-2 logarithm of a double lies within -1074..1024."""
    if resolution is None:
        return col("_value")
    # Spark's log2 uses the same formula but recomputes ln(2) for every value.
    magnitude = f"least(ln(abs(_value)) / {math.log(2)!r}D, 1025D) + 1100"
    return expr(
        f"floor(if(_value = 0, 0D, signum(_value) * ({magnitude})) * {2**resolution}D)"
    )


def _next_resolution(resolution: int, max_bin_size: int) -> int | None:
    return (
        None
        if max_bin_size <= _FEW_ROWS
        else _RESOLUTIONS[_RESOLUTIONS.index(resolution) + 1]
    )


def _count_bins(
    values_df: DataFrame, keys: Sequence[str], resolution: int | None
) -> DataFrame:
    return values_df.groupBy(*keys, _bin(resolution).alias("_bin")).agg(
        count("*").alias("records"),
        F.min("_value").alias("lowest"),
        F.max("_value").alias("highest"),
    )


def _collect_bins(
    values_df: DataFrame, resolution: int | None
) -> dict[tuple[int, int | None], list[Row]]:
    """Collect histogram bins in ascending order, keyed by column index and parent bin."""
    bins = defaultdict(list)
    for bin_row in sorted(
        _count_bins(values_df, ["column", "_parent"], resolution).collect(),
        key=lambda row: row.lowest,
    ):
        bins[bin_row.column, bin_row["_parent"]].append(bin_row)
    return bins


def _narrow_search(search: _QuantileSearch, bins: Sequence[Row]) -> _QuantileSearch:
    cumulative_counts = list(
        accumulate((row.records for row in bins), initial=search.below)
    )
    index = bisect_left(cumulative_counts, search.rank) - 1
    return _QuantileSearch(
        search.column,
        search.rank,
        search.records,
        cumulative_counts[index],
        bins[index],
    )


def _has_converged(search: _QuantileSearch, rank_error: float) -> bool:
    overshoot = search.below + search.bin.records - search.rank
    return (
        search.bin.lowest == search.bin.highest
        or overshoot <= rank_error * search.records
    )


def _build_bin_filter(searches: Iterable[_QuantileSearch]) -> Column:
    parent_bins = defaultdict(set)
    for search in searches:
        parent_bins[search.column].add(f"{search.bin['_bin']}L")
    conditions = (
        f"column = {column} AND _parent IN ({', '.join(sorted(bins))})"
        for column, bins in parent_bins.items()
    )
    return expr(" OR ".join(conditions))
