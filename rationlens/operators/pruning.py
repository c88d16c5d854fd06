"""Build data-skipping filters that limit a sorted table scan to the ranges relevant to a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod

from rationlens.domain import LAST_MONTH, SERIES_KEY

MOST_RANGES = 64
BUCKETS_PER_MONTH = 1024
SORT_KEY_BOUNDS = (BUCKETS_PER_MONTH, (LAST_MONTH + 1) * BUCKETS_PER_MONTH - 1)

# Values are first aggregated into this many bins to bound the data collected to the driver.
_RANGE_BINS = 4096


def slot_sort_key() -> Column:
    """Build an integer sort key that orders rows by month, then by a hash bucket of the series key."""
    return col("month") * BUCKETS_PER_MONTH + pmod(
        F.hash(*SERIES_KEY), BUCKETS_PER_MONTH
    )


def build_range_filter(
    df: DataFrame, column: str, bounds: tuple[int, int] | None = None
) -> Column:
    """Build a predicate from a few ranges that tightly cover all values of an integer column in ``df``.

    Parquet scans use it to skip row groups and pages by their statistics. Ranges are split at the largest gaps, so a
    late-arriving record gets its own small range instead of one spanning the full history. ``df`` is read twice, or
    once if ``bounds`` is provided.
    """
    min_value, max_value = bounds or df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return lit(False)
    bin_id = floor(col(column) / ((max_value - min_value) // _RANGE_BINS + 1))
    bin_bounds = sorted(
        row[1:]
        for row in df.groupBy(bin_id).agg(F.min(column), F.max(column)).collect()
    )
    if not bin_bounds:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(bin_bounds)), key=lambda i: bin_bounds[i - 1][1] - bin_bounds[i][0]
    )
    split_indices = sorted(
        i
        for i in indices_by_gap[: MOST_RANGES - 1]
        if bin_bounds[i][0] > bin_bounds[i - 1][1] + 1
    )
    ranges = [
        (bin_bounds[start][0], bin_bounds[end - 1][1])
        for start, end in zip([0, *split_indices], [*split_indices, len(bin_bounds)])
    ]
    is_in_range = expr(
        " OR ".join(
            f"({column} >= {low} AND {column} <= {high})" for low, high in ranges
        )
    )
    # Without this null check, codegen emits one per comparison, making the method too large for the JVM to compile.
    return col(column).isNotNull() & is_in_range
