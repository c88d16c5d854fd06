"""Readers that parse raw files from reporting offices into the input tables.

Each reader accepts a file, a directory or a glob. File IDs are assigned in path order, so name files in order of
precedence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from rationlens.domain import AMOUNT_COLUMNS, SERIES_MONTH_KEY
from rationlens.functions.csv_line import parse_record, split_records
from rationlens.operators.dedupe import first_per_key
from rationlens.operators.deliveries import cast_field
from rationlens.operators.joins import join_lookup
from rationlens.operators.ranking import with_row_number
from rationlens.sources.scratch import materialize
from rationlens.sources.tables import REPORT_FIELDS, SCHEMAS


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with a 1-based ``file_id`` and ``line_no`` and the source file's ``modified_at`` (UTC).

    Large files are read in parallel blocks. Only the per-block line counts are shuffled to assign line numbers.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("sequence"),
        _modified_at().alias("modified_at"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    blocks = lines.groupBy("file", "block").agg(
        F.min("sequence").alias("first"), count("*").alias("lines")
    )
    preceding_lines = expr("sum(lines) OVER (PARTITION BY file ORDER BY block) - lines")
    file_ids = with_row_number(blocks.select("file").distinct(), ["file"])
    offsets = blocks.select(
        "file", "block", (preceding_lines - col("first") + 1).alias("shift")
    ).join(file_ids, "file")
    return join_lookup(lines, materialize(offsets, "blocks"), ["file", "block"]).select(
        col("place").alias("file_id"),
        (col("sequence") + col("shift")).cast("int").alias("line_no"),
        "modified_at",
        "line_text",
    )


def read_return_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``annual_returns`` from wide CSV files, each with its own header. Malformed records get empty ``cells``."""
    records = _parse_numbered_records(
        _read_whole_files(spark, path), array_remove(split_records("content"), "")
    )
    return records.withColumn("cells", coalesce("cells", array()))


def read_household_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``household_sheet`` from a spreadsheet CSV export, keeping empty rows. Only the first file is used."""
    records = _parse_numbered_records(
        _read_whole_files(spark, path).where("file_id = 1"), split_records("content")
    )
    columns = [get("cells", index).alias(f"c{index + 1}") for index in range(5)]
    return records.select(col("line_no").cast("long").alias("row_no"), *columns)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``panel_uploads`` from uploaded CSV files, using the file modification time as ``uploaded_at``."""
    return read_numbered_lines(spark, path).withColumnRenamed(
        "modified_at", "uploaded_at"
    )


def read_map_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``region_shapes`` from GeoJSON files, one document per file."""
    return _read_whole_files(spark, path).toDF("shape_id", "geojson")


def read_register_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``district_register`` from CSV files of state and district number, with a header."""
    return spark.read.csv(path, SCHEMAS["district_register"], header=True, escape='"')


def read_alias_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``state_aliases`` from (spelling, map name) CSV files with a header, keeping the first row per spelling."""
    lines = _parse_numbered_records(
        _read_whole_files(spark, path), split_records("content")
    ).where("line_no > 1")
    aliases = lines.select(
        "file_id",
        "line_no",
        get("cells", 0).alias("spelling"),
        get("cells", 1).alias("map_name"),
    )
    return first_per_key(aliases.dropna(), ["spelling"], ["file_id", "line_no"]).select(
        "spelling", "map_name"
    )


def read_panel_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``monthly_panel`` from CSV files with one report per line and a common header naming the report fields.

    Extra columns, such as ratios, are ignored, and missing optional columns are null. Values that cannot be cast
    also become null, while ``inf`` and ``nan`` are left for downstream cleaning. ``reported_at`` is the file
    modification time. The files are read once, without a shuffle.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    headers = {header.strip(): header for header in reversed(raw_df.columns)}
    if missing := [
        name for name in (*SERIES_MONTH_KEY, *AMOUNT_COLUMNS) if name not in headers
    ]:
        raise ValueError(f"The panel files at {path} lack the columns {missing}.")

    def cast_column(name: str, dtype: str) -> Column:
        return cast_field(
            raw_df[headers[name]] if name in headers else lit(None).cast("string"),
            dtype,
        )

    return raw_df.select(
        monotonically_increasing_id().alias("record_id"),
        *[
            cast_column(name, dtype).alias(name)
            for name, dtype in REPORT_FIELDS.items()
        ],
        _modified_at().alias("reported_at"),
    )


def _modified_at() -> Column:
    """Return the source file's modification time in UTC, regardless of the session time zone."""
    micros = "unix_micros(_metadata.file_modification_time)"
    return expr(f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')")


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file into a single row of ``file_id`` and ``content``. Intended for small files only."""
    contents = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", col("value").alias("content")
    )
    return with_row_number(contents, ["file_path"]).select(
        col("place").alias("file_id"), "content"
    )


def _parse_numbered_records(whole_files: DataFrame, records: Column) -> DataFrame:
    exploded = whole_files.select("file_id", posexplode(records))
    return exploded.select(
        "file_id", (col("pos") + 1).alias("line_no"), parse_record("col").alias("cells")
    )
