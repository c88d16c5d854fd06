"""Choose partition counts based on data volume and cluster parallelism."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLED_PER_TASK = 500_000


def compute_partition_count(
    spark: SparkSession, records: int, fewest_per_task: int, most_per_task: int
) -> int:
    """Return a partition count of one per core, adjusted to avoid partitions that are too small or too large."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, records // fewest_per_task
    )
    return max(1, target_parallelism, math.ceil(records / most_per_task))


@contextmanager
def shuffles_sized_for(spark: SparkSession, records: int) -> Iterator[None]:
    """Temporarily increase ``spark.sql.shuffle.partitions`` if it is too low for ``records`` rows.

    This applies to actions run inside the block. Unlike a repartition, it lets partial aggregation reduce hot keys
    before the shuffle.
    """
    config_key = "spark.sql.shuffle.partitions"
    required_partitions = math.ceil(records / SHUFFLED_PER_TASK)
    if required_partitions <= (original_partitions := int(spark.conf.get(config_key))):
        yield
        return
    spark.conf.set(config_key, required_partitions)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_partitions)


def repartition_scan_if_needed(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row processing if it has fewer partitions than the cluster has cores."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def repartition_join_if_needed(joined_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition a join result if its input scan has too few partitions.

    The scan is checked because getting the join's own partition count would execute the join twice.
    """
    has_enough_partitions = repartition_scan_if_needed(scan_df) is scan_df
    return (
        joined_df
        if has_enough_partitions
        else joined_df.repartition(scan_df.sparkSession.sparkContext.defaultParallelism)
    )
