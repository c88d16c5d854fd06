"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rationlens.sources.tables import create_small_df, table_path

# Null, empty, blank and very long texts, a null ID, a duplicate row and a duplicate ID.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, "a text without an id"),
    (5, "the very same row twice"),
    (5, "the very same row twice"),
    (5, "another text under a used id"),
    (8, "one line after another\n" * 20_000),
    (9, "z" * 30_000),
    (10, "naïve 東京 🙂\u00a0\x00 12345"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or internal columns."""
    return df.withColumns({name: lit("extra") for name in names})


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def brute_force_components(ids: list, adjacency: list[list[bool]]) -> list[tuple]:
    """Return each node's ID, its degree excluding self-loops, and the minimum ID in its connected component."""
    neighbours = [
        {other for other, has_edge in enumerate(edges) if has_edge} - {node}
        for node, edges in enumerate(adjacency)
    ]
    rows = []
    for node, node_id in enumerate(ids):
        visited, frontier = {node}, {node}
        while (
            frontier := set().union(*(neighbours[member] for member in frontier))
            - visited
        ):
            visited |= frontier
        rows.append(
            (node_id, len(neighbours[node]), min(ids[member] for member in visited))
        )
    return rows
