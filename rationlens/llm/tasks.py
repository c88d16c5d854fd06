"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rationlens.functions.columns import ColumnOrName
from rationlens.llm.ragged import run_offsets, to_single_chunk
from rationlens.sources import files
from rationlens.sources.scratch import new_scratch_path

# Output columns as NumPy or Arrow arrays, in schema order.
Columns = Sequence[np.ndarray | pa.Array]
Sliced = TypeVar("Sliced", pa.Array, pa.RecordBatch)

# Text is processed in slices of about this size. A single longer text is never split across slices.
SLICE_BYTES = 4 * 2**20
# Spark buffers several off-heap copies of each batch sent to Python, so cap batches at just under two slices.
BATCH_BYTES = 15 * SLICE_BYTES // 8
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package = weakref.WeakSet()


def with_arrow_columns(
    df: DataFrame,
    input_col: ColumnOrName,
    func: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns that ``func`` computes row-wise from a single string, binary or array column.

    Only that column is sent to Python. Existing columns with the same names as the outputs are replaced.
    """
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_bounded_slices(batch, batch):
                yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = unused_column_name(df, "outputs")
    result_df = df.withColumn(result_col, udf(input_col))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return its output as a DataFrame."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        spark_schema,
    )


def map_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Repartition by integer keys and call ``func`` with batches of complete groups and their offsets.

    This avoids one Python call per group when there are millions of tiny groups. The caller must bound the group size.
    """

    def group_offsets(table: pa.Table) -> np.ndarray:
        return run_offsets(*(table[key].to_numpy() for key in keys))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            offsets = group_offsets(table)[:-1]
            pending_batches = table.slice(offsets[-1]).to_batches()
            if offsets[-1]:
                yield func(table.slice(0, offsets[-1]), offsets)
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield func(table, group_offsets(table))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and call ``func`` for each key present in ``left``. The right group may be empty."""
    spark_schema, arrow_schema = _prepare_arrow_task(left.sparkSession, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        batches = (
            [_to_record_batch(func(left_group, right_group), arrow_schema)]
            if len(left_group)
            else []
        )
        return pa.Table.from_batches(batches, arrow_schema)

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, spark_schema)
    )


def iter_bounded_slices(
    data: Sliced, column: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[Sliced]:
    """Yield consecutive slices of ``data``, each covering about ``target_size`` bytes or elements of ``column``."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    for start, end in pairwise(
        run_offsets(np.cumsum(lengths, dtype=np.int64) // target_size)
    ):
        yield data.slice(start, end - start)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column if isinstance(column, (pa.Array, pa.ChunkedArray)) else pa.array(column)
        for column in columns
    ]
    typed_arrays = [
        to_single_chunk(array).cast(field.type)
        for array, field in zip(arrays, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_arrays, schema=schema)


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip on shared storage so executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, f"{package_dir.name}-tasks.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
