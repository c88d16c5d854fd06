"""Jobs that ingest raw files into a data directory."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    lit,
    monotonically_increasing_id,
)

from rationlens.operators.deliveries import HOUSEHOLDS, MAP, PANEL, RETURN, parse_files
from rationlens.operators.partitioning import repartition_scan_if_needed
from rationlens.operators.regions import DEFAULT_ALIASES, extract_feature_names
from rationlens.session import run_concurrently
from rationlens.sources import files, raw_files
from rationlens.sources.scratch import materialize, new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import (
    REPORT_FIELDS,
    SCHEMAS,
    read_table,
    create_small_df,
    table_path,
)

QUARANTINE = "quarantine"

_SOURCE_KEY = ("file_id", "record_no")
_SHEET_COLUMNS = ("c1", "c2", "c3", "c4", "c5")


def load_raw_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the ``raw_files`` table into the data directory ``output`` and return one audit row per record.

    Annual returns, the household sheet, panel files and maps overwrite the four input tables. Panel and household
    rows also keep their source file ID and record number. Records with an unclosed quote, panel records that do not
    match their header and maps with invalid JSON are written to ``quarantine`` without affecting other records.
    """
    output = output or new_scratch_path(spark, "loaded")
    parsed_df = parse_files(
        repartition_scan_if_needed(read_table(spark, data_dir, "raw_files"))
    )
    records_df = materialize(
        parsed_df.withColumn("record_id", monotonically_increasing_id()), "records"
    )

    def select_valid_records(kind: str, *columns: str) -> DataFrame:
        return records_df.where(col("is_sound") & (col("kind") == kind)).selectExpr(
            *columns
        )

    sheet_exprs = [
        f"get(cells, {index}) AS {name}" for index, name in enumerate(_SHEET_COLUMNS)
    ]
    tables = {
        "annual_returns": select_valid_records(
            RETURN, "file_id", "record_no AS line_no", "cells"
        ),
        "household_sheet": select_valid_records(
            HOUSEHOLDS, "bigint(record_no) AS row_no", *sheet_exprs, *_SOURCE_KEY
        ),
        "monthly_panel": select_valid_records(
            PANEL,
            "record_id",
            *REPORT_FIELDS,
            "received_at AS reported_at",
            *_SOURCE_KEY,
        ),
        "region_shapes": select_valid_records(
            MAP, "file_id AS shape_id", "record_text AS geojson"
        ),
        QUARANTINE: records_df.where("NOT is_sound").select(
            *_SOURCE_KEY, "kind", "record_text"
        ),
    }
    write_tasks = {
        name: partial(replace_table, df, table_path(output, name))
        for name, df in tables.items()
    }
    return _build_load_audit(run_concurrently(spark, write_tasks))


def load_files_by_path(
    spark: SparkSession,
    data_dir: str,
    *,
    returns: str | None = None,
    households: str | None = None,
    register: str | None = None,
    panel: str | None = None,
    uploads: str | None = None,
    maps: str | None = None,
    aliases: str | None = None,
) -> DataFrame:
    """Overwrite input tables in the data directory from the given paths and return the row count of each.

    Each path is a file, directory or glob: GeoJSON for ``maps`` and CSV for the others. If maps are loaded and no
    aliases are given or already stored, the default aliases are written.
    """
    readers = {
        "annual_returns": (returns, raw_files.read_return_files),
        "household_sheet": (households, raw_files.read_household_file),
        "district_register": (register, raw_files.read_register_files),
        "monthly_panel": (panel, raw_files.read_panel_files),
        "panel_uploads": (uploads, raw_files.read_upload_files),
        "region_shapes": (maps, raw_files.read_map_files),
        "state_aliases": (aliases, raw_files.read_alias_files),
    }
    tables = {
        name: reader(spark, path) for name, (path, reader) in readers.items() if path
    }
    if (
        maps
        and not aliases
        and not files.exists(spark, table_path(data_dir, "state_aliases"))
    ):
        tables["state_aliases"] = create_small_df(
            spark, DEFAULT_ALIASES.items(), SCHEMAS["state_aliases"]
        )
    row_counts = [
        (name, replace_table(df, table_path(data_dir, name)).count())
        for name, df in tables.items()
    ]
    return create_small_df(spark, row_counts, "table_name string, records bigint")


def _build_load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Build one audit row per written record, with its load status and its cells, region names or report fields."""

    def build_audit_rows(
        table_name: str, kind: str, source_key: tuple, cells: Column, *fields: str
    ) -> DataFrame:
        audit_columns = (
            lit(kind),
            lit("loaded"),
            array_size(cells),
            array_join(cells, "|", ""),
        )
        audit_df = tables[table_name].select(*source_key, *audit_columns, *fields)
        return audit_df.toDF(
            *_SOURCE_KEY, "kind", "status", "cell_count", "cell_text", *fields
        )

    audit_dfs = [
        build_audit_rows(
            "monthly_panel",
            PANEL,
            _SOURCE_KEY,
            lit(None).cast("array<string>"),
            *REPORT_FIELDS,
        ),
        build_audit_rows(
            "annual_returns", RETURN, ("file_id", "line_no"), col("cells")
        ),
        build_audit_rows(
            "household_sheet", HOUSEHOLDS, _SOURCE_KEY, array(*_SHEET_COLUMNS)
        ),
        build_audit_rows(
            "region_shapes", MAP, ("shape_id", lit(1)), extract_feature_names("geojson")
        ),
        tables[QUARANTINE].select(
            *_SOURCE_KEY, "kind", lit("rejected").alias("status")
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), audit_dfs)
