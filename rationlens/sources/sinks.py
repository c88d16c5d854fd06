"""Writing Parquet tables so that a rerun replaces rows instead of adding them."""

from pyspark.sql import DataFrame


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table at ``path`` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return _read_back(rows, path)


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and read back the entire table."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=partition_by)
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
