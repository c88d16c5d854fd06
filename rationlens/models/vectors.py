"""Feature vector assembly for MLlib."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from rationlens.operators.partitioning import compute_partition_count
from rationlens.sources.scratch import cached

VECTOR_COLUMN = "features"

# Every MLlib fit caches its own copy of the rows as JVM objects of a few hundred bytes each, and slows sharply once
# they spill. Above this row count, clusterers and forests are fitted on packed numeric blocks instead.
MOST_VECTORS = 500_000

# Each task scans all of its vectors on every pass and must hold them as a single block.
VECTORS_PER_TASK = 500_000


def is_within_mllib_limit(records: int) -> bool:
    return records <= MOST_VECTORS


def with_vector(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the columns into a vector column, with size metadata so MLlib does not run a job to infer it."""
    vector = array_to_vector(array(*columns).cast("array<double>"))
    return rows.withColumn(VECTOR_COLUMN, vector).withMetadata(
        VECTOR_COLUMN, {"ml_attr": {"num_attrs": len(columns)}}
    )


@contextmanager
def training_vectors(
    rows: DataFrame,
    records: int,
    columns: Sequence[str],
    labels: Sequence[str] = (),
    key: str = "record_id",
) -> Iterator[DataFrame]:
    """Yield feature vectors and labels for about ``records`` rows, cached and partitioned and sorted by unique key.

    MLlib samples by position within a partition. Shuffling the few required columns once, ahead of dozens of
    passes, makes the fit independent of input order and reproducible after executor loss. It also rebalances
    partitions after a selective filter.
    """
    num_partitions = compute_partition_count(
        rows.sparkSession,
        records,
        fewest_per_task=10_000,
        most_per_task=VECTORS_PER_TASK,
    )
    with cached(
        rows.select(key, *columns, *labels)
        .repartition(num_partitions, key)
        .sortWithinPartitions(key)
    ) as partitioned_df:
        yield with_vector(partitioned_df, columns).select(VECTOR_COLUMN, *labels)
