"""Rank rows without sorting an entire group in a single task.

A full ranking uses a distributed sort and numbers the rows within each partition. Only the partition sizes are
collected to the driver, to compute the offsets that convert local row numbers into global positions.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from rationlens.functions.columns import ColumnOrName
from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle, so each task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= limit)


def with_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based bigint row number within each group."""
    sorted_df = materialize(_with_partition_row_number(rows, [*keys, *order]), "sorted")
    offsets = _partition_offsets(
        dict(sorted_df.groupBy("_partition").count().collect())
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    )
    ranked_df = sorted_df.select(
        *rows.columns, (partition_offset + col("_row") + 1).alias("place")
    )
    if not keys:
        return ranked_df
    group_offsets = ranked_df.groupBy(*keys).agg((F.min("place") - 1).alias("_ahead"))
    return (
        join_lookup(ranked_df, group_offsets, keys)
        .withColumn("place", col("place") - col("_ahead"))
        .drop("_ahead")
    )


def position_sums(
    rows: DataFrame, order: Sequence[ColumnOrName], label: str
) -> tuple[Counter, Counter]:
    """Return the row count and the sum of 0-based ranks for each value of the low-cardinality ``label`` column."""
    partition_stats = (
        _with_partition_row_number(rows, order)
        .groupBy("_partition", label)
        .agg(F.count("*"), F.sum("_row"))
        .collect()
    )
    partition_sizes = Counter()
    label_counts = Counter()
    rank_sums = Counter()
    for partition_id, label_value, count, _ in partition_stats:
        partition_sizes[partition_id] += count
        label_counts[label_value] += count
    offsets = _partition_offsets(partition_sizes)
    for partition_id, label_value, count, local_rank_sum in partition_stats:
        rank_sums[label_value] += count * offsets[partition_id] + local_rank_sum
    return label_counts, rank_sums


def _with_partition_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    local_row_number = monotonically_increasing_id() % 2**_ROW_BITS
    return rows.orderBy(*order).withColumns(
        {"_partition": spark_partition_id(), "_row": local_row_number}
    )


def _partition_offsets(partition_sizes: Mapping[int, int]) -> list[int]:
    """Return the number of rows preceding each partition."""
    return list(
        accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
