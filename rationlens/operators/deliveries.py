"""Parsing of delivered files into records, with type casting for panel files.

Each file, including its header, is parsed in the task that reads it, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from rationlens.functions.columns import with_computed_columns
from rationlens.functions.csv_line import parse_record, split_records
from rationlens.functions.numbers import to_double, to_number, to_bounded_int
from rationlens.functions.text import trimmed
from rationlens.operators.regions import is_valid_json
from rationlens.sources.tables import REPORT_FIELDS

RETURN = "return"
HOUSEHOLDS = "households"
PANEL = "panel"
MAP = "map"


def parse_files(deliveries_df: DataFrame) -> DataFrame:
    """Parse files into one row per record, skipping panel headers. A map file is a single record.

    Each row has file_id, a 1-based record_no, kind, received_at and the validity flag ``is_sound``. Valid panel records
    have typed report fields and other valid CSV records have ``cells``. Maps and malformed records keep ``record_text``.
    """
    is_map = col("kind") == MAP
    is_panel = col("kind") == PANEL
    records = when(is_map, array("content")).otherwise(
        array_remove(split_records("content"), "")
    )
    split_df = with_computed_columns(
        deliveries_df.where("content != ''"), {"records": records}
    ).drop("content")
    header = when(is_panel, transform(parse_record(get("records", 0)), trimmed))
    field_indices = array(
        *[array_position("header", name) - 1 for name in REPORT_FIELDS]
    ).cast("array<int>")
    records_df = with_computed_columns(
        with_computed_columns(split_df, {"header": header}),
        {"places": field_indices, "width": array_size("header")},
    )
    records_df = records_df.select(
        "file_id", "kind", "received_at", "places", "width", posexplode("records")
    )
    records_df = with_computed_columns(
        records_df.where(~is_panel | (col("pos") > 0)),
        {"cells": when(~is_map, parse_record("col"))},
    )

    matches_header = coalesce(array_size("cells") == col("width"), lit(False))
    is_valid = (
        when(is_map, is_valid_json("col"))
        .when(is_panel, matches_header)
        .otherwise(col("cells").isNotNull())
    )
    raw_fields = {
        name: when(matches_header, get("cells", col("places")[i]))
        for i, name in enumerate(REPORT_FIELDS)
    }
    return with_computed_columns(
        records_df, {"is_sound": is_valid, **raw_fields}
    ).select(
        "file_id",
        (col("pos") + 1).alias("record_no"),
        "kind",
        "received_at",
        "is_sound",
        when(~is_panel, col("cells")).alias("cells"),
        when(is_map | ~col("is_sound"), col("col")).alias("record_text"),
        *[
            cast_field(col(name), data_type).alias(name)
            for name, data_type in REPORT_FIELDS.items()
        ],
    )


def cast_field(raw_value: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, or null if invalid. ``inf`` and ``nan`` are preserved for the cleaning step."""
    if data_type == "int":
        return to_bounded_int(to_number(raw_value), -(2**31), 2**31 - 1)
    return to_double(raw_value) if data_type == "double" else raw_value
