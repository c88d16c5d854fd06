"""Compute the mean silhouette score under squared Euclidean distance, without pairwise comparisons.

A point's mean squared distance to a cluster's members equals its squared distance to the centroid plus the
cluster's variance. One pass therefore computes the centroids and variances, and a second scores each point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, coalesce, count, expr, greatest, lit, try_divide

from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import double_literal
from rationlens.operators.distances import (
    select_by_cluster,
    compute_cluster_means,
    with_squared_distances,
)


@dataclass(frozen=True)
class Silhouette:
    """Silhouette result for one clustering. ``value`` is None if there are fewer than two non-empty clusters."""

    records: int
    clusters_used: int
    value: float | None


def compute_silhouettes(
    points: DataFrame, feature_cols: Sequence[str], label_cols: Sequence[str]
) -> dict[str, Silhouette]:
    """Compute the mean silhouette score for each cluster label column, in two passes in total."""
    variance = expr(" + ".join(f"var_pop({name})" for name in feature_cols))
    cluster_stats = compute_cluster_means(
        points,
        feature_cols,
        label_cols,
        count("*").alias("records"),
        variance.alias("variance"),
    )
    scorable_cols = [
        label_col for label_col in label_cols if len(cluster_stats[label_col]) > 1
    ]
    for label_col in scorable_cols:
        points = _with_silhouette(
            points, feature_cols, label_col, cluster_stats[label_col]
        )
    mean_scores = (
        points.agg(*[avg(name).alias(name) for name in scorable_cols]).first().asDict()
        if scorable_cols
        else {}
    )
    return {
        label_col: Silhouette(
            sum(cluster.records for cluster in clusters),
            len(clusters),
            mean_scores.get(label_col),
        )
        for label_col, clusters in cluster_stats.items()
    }


def _with_silhouette(
    points: DataFrame, feature_cols: Sequence[str], label_col: str, clusters: list[Row]
) -> DataFrame:
    """Replace the cluster labels in ``label_col`` with each point's silhouette coefficient."""
    centroids = {
        f"_to_mean_{index}": cluster.mean for index, cluster in enumerate(clusters)
    }
    intra_exprs, inter_exprs = {}, []
    for distance_col, cluster in zip(centroids, clusters, strict=True):
        mean_dist = f"({distance_col} + {double_literal(cluster.variance)})"
        inter_exprs.append(f"if({label_col} = {cluster.number}, NULL, {mean_dist})")
        # Exclude the point itself from the intra-cluster mean, which is null for a singleton cluster.
        intra_exprs[cluster.number] = (
            f"try_divide({mean_dist} * {cluster.records}, {cluster.records - 1})"
        )
    intra_dist = select_by_cluster(label_col, intra_exprs)
    inter_dist = expr(f"least({', '.join(inter_exprs)})")
    silhouette = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    return with_computed_columns(
        with_squared_distances(points, feature_cols, centroids), {label_col: silhouette}
    ).drop(*centroids)
