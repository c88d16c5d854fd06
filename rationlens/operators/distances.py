"""The assignment and update steps of clustering: distances to a small set of centres, and cluster means."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, expr, posexplode

from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import squared_distance
from rationlens.sources.tables import collect_bounded

# A coordinate is a number or an SQL expression.
Point = Sequence[float | str]

# Batch size for adding distance columns, which keeps each generated method small enough for the JVM to compile.
POINTS_PER_STEP = 6

MAX_CLUSTERS = 1_000


def with_squared_distances(
    df: DataFrame, feature_columns: Sequence[str], points: Mapping[str, Point]
) -> DataFrame:
    """Add a squared Euclidean distance column for each point, named by its key in ``points``."""
    distances = [
        (name, squared_distance(feature_columns, point))
        for name, point in points.items()
    ]
    while len(distances) > POINTS_PER_STEP:
        df = with_computed_columns(df, dict(distances[:POINTS_PER_STEP]))
        distances = distances[POINTS_PER_STEP:]
    return df.withColumns(dict(distances))


def with_nearest_cluster(
    df: DataFrame, distance_columns: Mapping[int, str]
) -> DataFrame:
    """Replace the per-cluster squared distance columns with the nearest ``cluster`` and the ``anomaly_score``.

    The score is the Euclidean distance to that cluster's centre. Ties go to the lowest cluster number.
    """
    min_distance_sql = f"least(double('NaN'), {', '.join(distance_columns.values())})"
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster}"
        for cluster, name in sorted(distance_columns.items())
    )
    output_columns = {
        "cluster": expr(f"CASE {min_distance_sql} {when_clauses} END"),
        "anomaly_score": expr(f"sqrt({min_distance_sql})"),
    }
    return with_computed_columns(df, output_columns).drop(*distance_columns.values())


def select_by_cluster(cluster_column: str, expressions: Mapping[int, str]) -> Column:
    """Build a CASE expression that selects the SQL expression for each row's cluster number."""
    return expr(
        f"CASE {cluster_column} {' '.join(f'WHEN {cluster} THEN {sql}' for cluster, sql in expressions.items())} END"
    )


def compute_cluster_means(
    points: DataFrame,
    feature_columns: Sequence[str],
    cluster_columns: Sequence[str],
    *aggregates: Column,
) -> dict[str, list[Row]]:
    """Collect each cluster's ``number``, ``mean`` and extra aggregates for every cluster column in a single pass."""
    stats_df = (
        points.select(
            *feature_columns,
            posexplode(array(*cluster_columns)).alias("labeling", "number"),
        )
        .groupBy("labeling", "number")
        .agg(array(*map(avg, feature_columns)).alias("mean"), *aggregates)
    )
    clusters = sorted(collect_bounded(stats_df, MAX_CLUSTERS, "clusters"))
    return {
        name: [row for row in clusters if row.labeling == index]
        for index, name in enumerate(cluster_columns)
    }
