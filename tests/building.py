"""Builders for small test tables. All names and values are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rationlens.domain import FEATURE_COLUMNS, FRAUD_TYPES
from rationlens.sources.tables import SCHEMAS, create_small_df, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_VALID_REPORT = {
    "record_id": None,
    "state": "Velmara Plains",
    "district": "VEL_D01",
    "year": 2019,
    "month": 1,
    "commodity": "Rice",
    "allocation": 10.0,
    "offtake": 9.0,
    "hh_count": 2000,
    "fraud_type": "none",
    "is_fraud": 0,
    "price_index": 100.0,
    "rainfall": 150.0,
    "transport_cost": 25.0,
    "storage_loss": 5.0,
    "reported_at": datetime(2019, 2, 3),
}

# Two models of each type. Edge cases: a disabled feature, a duplicate centroid, a centroid far from all data, a split
# with a null threshold and a single-leaf tree.
PRETRAINED_MODELS = {
    "saved_scales": list(
        zip(FEATURE_COLUMNS, [12.5, 12.0, 22.0, 22.0, 1.5, 11.0, 88.0, 0.0, 2.75])
    ),
    "saved_centers": [
        ("current", 7, 0.8, 0.75, 0.45, 4.1, 3.0, 9.1, 1.7, 0.0, 1.8),
        ("current", 2, 0.8, 0.75, 0.45, 4.1, 3.0, 9.1, 1.7, 0.0, 1.8),
        ("current", 3, 2.4, 2.3, 0.3, 4.3, 3.1, 9.0, 1.2, 0.5, 1.5),
        ("current", -1, 900.0, -900.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 900.0),
        ("candidate", 0, 1.0, 1.0, 0.2, 4.4, 3.2, 8.5, 0.6, 0.0, 1.1),
        ("candidate", 1, 1.3, 0.3, 3.5, 1.0, 0.7, 9.2, 2.3, 0.0, 1.6),
    ],
    "saved_trees": [
        ("current", 0, 1, "hh_count", 4000.0, 17.0, 1.0),
        ("current", 0, 2, "month", 90.0, 11.75, 1.0),
        ("current", 0, 3, None, None, 27.0, 1.0),
        ("current", 0, 4, None, None, 11.0, 1.0),
        ("current", 0, 5, None, 3.0, 12.5, 1.0),
        ("current", 4, 1, "rainfall", None, 1.0, 0.1),
        ("current", 4, 2, None, None, 5.0, 0.1),
        ("current", 4, 3, None, None, -5.0, 0.1),
        ("candidate", 0, 1, "price_index", 100.0, 0.0, 0.5),
        ("candidate", 0, 2, None, None, 16.0, 0.5),
        ("candidate", 0, 3, None, None, 18.0, 0.5),
        ("candidate", 1, 1, None, None, 17.0, 0.5),
    ],
    "saved_state_scales": [
        ("Velmara Plains", 2.5, 12.5, 12.0, 22.0, 22.0, 1.5, 11.0, 88.0, 0.0, 2.75),
        ("Velmara Hills", 1.5, 10.0, 10.0, 20.0, 20.0, 1.0, 10.0, 80.0, 12.0, 3.0),
        ("Never Reports", 1.0, *[1.0] * 9),
    ],
    "saved_state_centers": [
        ("Velmara Plains", 7, 0.8, 0.75, 0.45, 4.1, 3.0, 9.1, 1.7, 0.0, 1.8),
        ("Velmara Plains", 2, 0.8, 0.75, 0.45, 4.1, 3.0, 9.1, 1.7, 0.0, 1.8),
        ("Velmara Plains", 3, 2.4, 2.3, 0.3, 4.3, 3.1, 9.0, 1.2, 0.5, 1.5),
        ("Velmara Hills", 4, *[90.0] * 9),
        ("Never Reports", 0, *[1.0] * 9),
    ],
    "saved_fraud_trees": [
        (0, 1, "offtake_pct", 90.0, 0.1, 0.25, 0.25, 0.5),
        (0, 2, None, None, 0.7, 0.0, 0.5, 0.5),
        (0, 3, "rainfall", None, 0.05, 0.5, 0.25, 0.25),
        (0, 6, None, None, 1.0, 0.0, 0.0, 1.0),
        (0, 7, None, 2.0, 0.05, 0.75, 0.125, 0.125),
        (3, 1, None, None, 0.1, 0.25, 0.375, 0.375),
    ],
}


def make_report(**overrides) -> dict:
    """Return a valid report with the given fields overridden."""
    return {**_VALID_REPORT, **overrides}


def numbered(reports: Iterable[dict], first: int = 1) -> list[dict]:
    return [
        {**report, "record_id": record_id}
        for record_id, report in enumerate(reports, start=first)
    ]


def make_baseline_reports(
    months: Iterable[int], districts: int = 3, seed: int = 1
) -> list[dict]:
    """Generate district reports for two states, with offtake scaled to household count and some fraud of each type."""
    rng = random.Random(seed)
    offtake_ratio_ranges = {
        "none": (0.9, 1.0),
        "over_withdrawal": (1.1, 1.5),
        "diversion": (0.2, 0.5),
        "ghost": (0.0, 0.0),
    }
    reports = []
    for month, state, district_no in product(
        months, ("Velmara Plains", "Velmara Hills"), range(1, districts + 1)
    ):
        households = 1000 * (1 + 2 * (district_no % 4)) + 500 * (
            state == "Velmara Hills"
        )
        allocation = round(households / 200 * rng.uniform(0.9, 1.1), 3)
        fraud_type = rng.choice(FRAUD_TYPES) if rng.random() < 0.1 else "none"
        reports.append(
            make_report(
                state=state,
                district=f"VEL_D{district_no:02d}",
                year=2019 + (month - 1) // 12,
                month=month,
                allocation=allocation,
                offtake=round(
                    allocation * rng.uniform(*offtake_ratio_ranges[fraud_type]), 3
                ),
                hh_count=households,
                fraud_type=fraud_type,
                is_fraud=int(fraud_type != "none"),
                price_index=round(rng.uniform(80, 120), 2),
                rainfall=round(rng.uniform(0, 300), 2),
                transport_cost=round(rng.uniform(5, 50), 2),
                storage_loss=round(rng.uniform(0, 10), 2),
                reported_at=datetime(2019, 1, 5) + timedelta(days=30.4 * month),
            )
        )
    return numbered(reports)


def make_panel_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    return create_small_df(
        spark, [report.values() for report in reports], SCHEMAS["monthly_panel"]
    )


def write_parquet_file(
    path: Path, table: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Write rows of an input table as one Parquet file."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write or overwrite a data directory with the pretrained models and the given tables."""
    for name, rows in {**PRETRAINED_MODELS, **tables}.items():
        write_parquet_file(Path(table_path(str(data_dir), name)), name, rows)
    return str(data_dir)
