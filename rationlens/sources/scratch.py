"""Working space that outlives any executor, inside the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rationlens.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every machine of the cluster can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rationlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that is deleted on application exit."""
    scratch_dir, _ = _create_scratch_dir(spark)
    return f"{scratch_dir}/{name}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table and reading it back."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, name))


def materialize_with_count(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, which is read from the Parquet footers."""
    materialized = materialize(rows, name)
    return materialized, materialized.count()


class RollingTable:
    """A scratch table that is rewritten on each iteration. Only the latest version is retained."""

    def __init__(self, name: str):
        self._name, self._remove_latest = name, None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize a new version. ``rows`` may depend on the previous version, which is deleted after the write."""
        scratch_dir, cleanup = _create_scratch_dir(rows.sparkSession)
        materialized = _write_and_reload(rows, f"{scratch_dir}/{self._name}")
        if self._remove_latest:
            self._remove_latest()
        self._remove_latest = cleanup
        return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_scratch_dir(spark: SparkSession) -> tuple[str, Callable[[], bool]]:
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/rationlens-{uuid.uuid4().hex}"
    )
    return scratch_dir, files.create_temp_dir(spark, scratch_dir)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
