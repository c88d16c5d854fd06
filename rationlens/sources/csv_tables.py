"""Read and write tables as CSV directories that round-trip without loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 500_000

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite ``path`` with CSV files with headers. Nulls are written as empty fields, empty strings as ``""``."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by ``write_csv``, failing if a header or value does not match the schema."""
    # Spark reads both missing values and nullValue as null. A random sentinel keeps "" as an empty string.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.options(multiLine=True, mode="FAILFAST", enforceSchema=False).csv(
        path
    )
