"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory under the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rationlens.domain import FEATURE_COLUMNS, FRAUD_TYPES

# District report fields, in CSV column order.
REPORT_FIELDS = {
    "state": "string",
    "district": "string",
    "year": "int",
    "month": "int",
    "commodity": "string",
    "allocation": "double",
    "offtake": "double",
    "hh_count": "int",
    "fraud_type": "string",
    "is_fraud": "int",
    "price_index": "double",
    "rainfall": "double",
    "transport_cost": "double",
    "storage_loss": "double",
}


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


_FEATURES_DDL = to_ddl(dict.fromkeys(FEATURE_COLUMNS, "double"))

SCHEMAS = {
    "monthly_panel": f"record_id bigint, {to_ddl(REPORT_FIELDS)}, reported_at timestamp_ntz",
    "panel_uploads": "file_id bigint, line_no int, uploaded_at timestamp_ntz, line_text string",
    "annual_returns": "file_id bigint, line_no int, cells array<string>",
    "district_register": "state string, district_no bigint",
    "household_sheet": "row_no bigint, c1 string, c2 string, c3 string, c4 string, c5 string",
    "state_aliases": "spelling string, map_name string",
    "region_shapes": "shape_id bigint, geojson string",
    "saved_scales": "feature string, divisor double",
    "saved_centers": f"model_name string, cluster_no int, {_FEATURES_DDL}",
    "saved_trees": (
        "model_name string, tree_no int, node_no int, feature string, threshold double, node_value double, "
        "weight double"
    ),
    "saved_state_scales": f"state string, threshold double, {_FEATURES_DDL}",
    "saved_state_centers": f"state string, cluster_no int, {_FEATURES_DDL}",
    "saved_fraud_trees": (
        "tree_no int, node_no int, feature string, threshold double, "
        + to_ddl({f"{outcome}_share": "double" for outcome in ("fraud", *FRAUD_TYPES)})
    ),
    "model_files": "path string, model_set string, content binary",
    "raw_files": "file_id bigint, kind string, received_at timestamp_ntz, content string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_panel")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as model parameters, to the driver. Raise if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as model metrics. Uses Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
