"""Pack rows into dense numeric blocks for iterative training on large datasets.

Each value takes eight bytes, and a block is spilled to disk or passed to NumPy as a unit, so a pass costs about the
same per row whether or not the blocks fit in memory. Task functions are pickled by value and may only use NumPy.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from rationlens.operators.partitioning import compute_partition_count
from rationlens.session import default_setting
from rationlens.sources.scratch import cached

# In each block, ``keys`` holds one int64 per row and ``figures`` holds a matrix of shape (features, rows).
BLOCK_SCHEMA = "first_key bigint, keys binary, figures binary"
ROWS_PER_BLOCK = 10_000
ROWS_PER_TASK = 1_000_000

# Limit each Arrow batch to a few blocks. By default, Spark buffers most of a task's blocks before sending any.
BYTES_PER_BATCH = 2 * 2**20


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they run on executors without this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def sampling_key(seed: int) -> Column:
    """Return a per-record hash key that keeps sampling deterministic across partitionings and task retries."""
    return xxhash64(lit(seed), "record_id").alias("key")


def uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    """Generate a uniform value in [0, 1) for each key using SplitMix64. Different streams are independent."""
    bits = keys.view(np.uint64) + np.uint64((stream + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits >> np.uint64(11)).view(np.int64) * 2.0**-53


def block_tasks(rows: DataFrame, records: int) -> int:
    return compute_partition_count(
        rows.sparkSession,
        records,
        fewest_per_task=10 * ROWS_PER_BLOCK,
        most_per_task=ROWS_PER_TASK,
    )


def pack(keys: np.ndarray, features: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(keys), ROWS_PER_BLOCK):
        chunk = slice(start, start + ROWS_PER_BLOCK)
        block = {
            "first_key": int(keys[start]),
            "keys": keys[chunk].tobytes(),
            "figures": features[:, chunk].tobytes(),
        }
        yield pa.RecordBatch.from_pylist([block])


def unpack(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for packed_keys, packed_features in zip(
            batch["keys"], batch["figures"], strict=True
        ):
            keys = np.frombuffer(packed_keys.as_buffer(), np.int64)
            yield keys, np.frombuffer(packed_features.as_buffer(), np.float64).reshape(
                -1, len(keys)
            )


@contextmanager
def cached_blocks(blocks: DataFrame) -> Iterator[DataFrame]:
    """Cache blocks for repeated passes, defaulting to small Arrow batches within the context."""
    batch_size_conf = default_setting(
        blocks.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        BYTES_PER_BATCH,
    )
    with batch_size_conf, cached(blocks):
        yield blocks


@contextmanager
def packed_points(
    rows: DataFrame, records: int, columns: Sequence[str], seed: int
) -> Iterator[DataFrame]:
    """Pack ``columns`` into cached blocks in size-bounded partitions. ``records`` is the approximate row count."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *features = (column.to_numpy() for column in batch.columns)
            yield from pack(keys, np.array(features, np.float64))

    blocks = rows.select(sampling_key(seed), *columns).mapInArrow(
        to_blocks, BLOCK_SCHEMA
    )
    with cached_blocks(
        blocks.repartition(block_tasks(rows, records), "first_key")
    ) as partitioned_blocks:
        # Materialize the cache before training runs share it, or each run would pack the rows again.
        partitioned_blocks.count()
        yield partitioned_blocks


def summed(
    blocks: DataFrame, shape: Sequence[int], measure: Callable[..., np.ndarray]
) -> np.ndarray:
    """Apply ``measure`` to each block's keys and features, and sum the resulting arrays element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(all="ignore"):
            sums = sum(
                (measure(*block) for block in unpack(batches)), np.zeros(shape)
            ).ravel()
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "total": sums[nonzero_indices]}
        )

    totals = np.zeros(shape)
    for index, total in (
        blocks.mapInArrow(sum_partition, "place bigint, total double")
        .groupBy("place")
        .sum("total")
        .collect()
    ):
        totals.flat[index] = total
    return totals
