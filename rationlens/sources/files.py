"""File listing and JSON metadata helpers for shared storage, using the Hadoop FileSystem API."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_file_version(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the file's size and modification time, for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return {"bytes": status.getLen(), "modified_at": status.getModificationTime()}


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the entries directly under ``folder``, excluding those that Spark treats as hidden."""
    fs, glob_pattern = _get_fs_and_path(spark, f"{folder}/[^_.]*")
    return len(fs.globStatus(glob_pattern))


def create_temp_dir(spark: SparkSession, path: str) -> Callable[[], bool]:
    """Create a new directory that is deleted on application exit, and return a callback to delete it earlier."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON metadata file, overwriting it if it exists."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON file written by ``write_note``. Return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
