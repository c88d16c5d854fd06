"""Clustering-based anomaly detectors. A report's score is its distance to its cluster centre."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import TypeVar

from pyspark.ml.clustering import (
    BisectingKMeans,
    BisectingKMeansModel,
    KMeans,
    KMeansModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
)

from rationlens.domain import SEED
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import double_literal
from rationlens.models.bisecting import fit_bisecting
from rationlens.models.blocks import packed_points
from rationlens.models.kmeans import run_lloyd_iterations, initialize_centers
from rationlens.models.scaling import (
    FeatureSummary,
    Scaling,
    scaled_name,
    summarize_features,
)
from rationlens.models.vectors import (
    VECTOR_COLUMN,
    is_within_mllib_limit,
    training_vectors,
    with_vector,
)
from rationlens.operators.distances import (
    select_by_cluster,
    compute_cluster_means,
    with_nearest_cluster,
    with_squared_distances,
)
from rationlens.operators.silhouette import Silhouette, compute_silhouettes
from rationlens.session import run_concurrently
from rationlens.sources.scratch import cached

Name = TypeVar("Name")

KMEANS = "kmeans"
BISECTING_KMEANS = "bisecting_kmeans"
CLUSTERER_KINDS = (KMEANS, BISECTING_KMEANS)

CLUSTERS = 6
ITERATIONS = 8

# Set the solver explicitly to avoid the extra pass k-means makes to select one.
_ESTIMATORS = {KMEANS: partial(KMeans, solver="row"), BISECTING_KMEANS: BisectingKMeans}


@dataclass(frozen=True)
class Clusterer:
    """Cluster centres in scaled units, keyed by cluster ID, and the scaling used to fit them.

    Rows are assigned to the nearest centre, or by traversing the bisecting k-means tree if ``splits`` is set.
    """

    scaling: Scaling
    centers: Mapping[int, Sequence[float]]
    splits: BisectingKMeansModel | None = None

    @classmethod
    def from_mllib(
        cls, model: KMeansModel | BisectingKMeansModel, scaling: Scaling
    ) -> "Clusterer":
        centers = {
            cluster_id: center.tolist()
            for cluster_id, center in enumerate(model.clusterCenters())
        }
        return cls(
            scaling, centers, model if isinstance(model, BisectingKMeansModel) else None
        )

    @property
    def kind(self) -> str:
        return KMEANS if self.splits is None else BISECTING_KMEANS

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``anomaly_score`` to valid rows, overwriting the columns if they exist."""
        return self.score_scaled(self.scaling.apply(rows)).drop(*self.scaling.columns)

    def score_scaled(self, scaled_df: DataFrame) -> DataFrame:
        """Like ``score``, but for rows that are already scaled."""
        distance_cols = {
            cluster_id: f"_to_center_{index}"
            for index, cluster_id in enumerate(self.centers)
        }
        centers_by_col = {
            distance_cols[cluster_id]: center
            for cluster_id, center in self.centers.items()
        }
        distances_df = with_squared_distances(
            scaled_df, self.scaling.columns, centers_by_col
        )
        if self.splits is None:
            return with_nearest_cluster(distances_df, distance_cols)
        vectors = with_vector(distances_df.drop("cluster"), self.scaling.columns)
        assigned_df = self.splits.transform(vectors).drop(VECTOR_COLUMN)
        return with_computed_columns(
            assigned_df,
            {"anomaly_score": sqrt(select_by_cluster("cluster", distance_cols))},
        ).drop(*centers_by_col)

    def explain(self, scored_df: DataFrame) -> DataFrame:
        """Add the ``feature`` that contributes most to each row's distance from its centre. Ties go to the first.

        Also adds the row's ``observed`` value and the centre's ``typical`` value, both unscaled, and ``gap_share``,
        the feature's fraction of the squared distance.
        """
        features = list(self.scaling.divisors)
        divisors = list(self.scaling.divisors.values())
        center_exprs = {
            cluster_id: f"array({', '.join(map(double_literal, center))})"
            for cluster_id, center in self.centers.items()
        }
        squared_diff_exprs = [
            f"pow({scaled_name(feature)} - _center[{index}], 2)"
            for index, feature in enumerate(features)
        ]
        with_center_df = with_computed_columns(
            self.scaling.apply(scored_df),
            {"_center": select_by_cluster("cluster", center_exprs)},
        )
        squared_diffs_df = with_computed_columns(
            with_center_df, {"_gaps": expr(f"array({', '.join(squared_diff_exprs)})")}
        )
        top_feature_index = (array_position("_gaps", array_max("_gaps")) - 1).cast(
            "int"
        )
        squared_distance = expr(
            " + ".join(f"_gaps[{index}]" for index in range(len(features)))
        )
        return squared_diffs_df.select(
            *scored_df.columns,
            lit(features)[top_feature_index].alias("feature"),
            array(*features)[top_feature_index].alias("observed"),
            (
                col("_center")[top_feature_index] * lit(divisors)[top_feature_index]
            ).alias("typical"),
            try_divide(array_max("_gaps"), squared_distance).alias("gap_share"),
        )


@dataclass(frozen=True)
class ClustererFits:
    """Feature summary and fitted clusterers. ``models`` is empty if there were no training rows."""

    summary: FeatureSummary
    models: dict[str, Clusterer]


def fit_clusterers(
    rows: DataFrame,
    kinds: Sequence[str] = CLUSTERER_KINDS,
    clusters: int = CLUSTERS,
    seed: int = SEED,
) -> ClustererFits:
    """Fit the scaling on valid rows, then fit one clusterer of each kind on the scaled features."""
    summary = summarize_features(rows)
    candidates = {kind: (kind, clusters) for kind in kinds}
    return ClustererFits(
        summary,
        fit_with_scaling(rows, summary.records, summary.scaling, candidates, seed),
    )


def fit_with_scaling(
    rows: DataFrame,
    row_count: int,
    scaling: Scaling,
    candidates: Mapping[Name, tuple[str, int]],
    seed: int = SEED,
) -> dict[Name, Clusterer]:
    """Fit the (kind, cluster count) candidates concurrently on all rows. Return an empty dict for empty input."""
    if not row_count:
        return {}
    if not is_within_mllib_limit(row_count):
        with packed_points(
            scaling.apply(rows), row_count, scaling.columns, seed
        ) as blocks:
            return _fit_on_blocks(blocks, scaling, candidates, seed)
    with training_vectors(scaling.apply(rows), row_count, scaling.columns) as vectors:
        fit_tasks = {
            name: partial(_fit_mllib_clusterer, vectors, scaling, *candidate, seed)
            for name, candidate in candidates.items()
        }
        return run_concurrently(rows.sparkSession, fit_tasks)


def refine_centers(
    clusterer: Clusterer, rows: DataFrame, max_iterations: int = ITERATIONS
) -> Clusterer:
    """Warm-start k-means from the existing centres to preserve cluster IDs. MLlib's estimator does not support this."""
    scaling = clusterer.scaling
    refined = Clusterer(scaling, clusterer.centers)
    with cached(scaling.apply(rows).select(scaling.columns)) as scaled_df:
        for _ in range(max_iterations):
            updated = _update_centers(scaled_df, refined)
            if updated == refined:
                break
            refined = updated
    return refined


def score_with_clusterers(
    rows: DataFrame, clusterers: Mapping[str, Clusterer]
) -> DataFrame:
    """Add ``<name>_cluster`` and ``<name>_score`` for each clusterer, plus the last clusterer's scaled features."""
    for scaling, names in groupby(
        clusterers, key=lambda name: clusterers[name].scaling
    ):
        rows = scaling.apply(rows)
        for name in names:
            column_mapping = {
                "cluster": f"{name}_cluster",
                "anomaly_score": f"{name}_score",
            }
            rows = (
                clusterers[name].score_scaled(rows).withColumnsRenamed(column_mapping)
            )
    return rows


def compare_costs(
    rows: DataFrame, clusterers: Mapping[Name, Clusterer]
) -> dict[Name, float | None]:
    """Compute each clusterer's sum of squared scores in a single pass. Costs are None for empty input."""
    clusterers_by_alias = {
        f"model{index}": clusterer
        for index, clusterer in enumerate(clusterers.values())
    }
    costs_df = score_with_clusterers(rows, clusterers_by_alias).agg(
        *[F.sum(col(f"{alias}_score") ** 2) for alias in clusterers_by_alias]
    )
    return dict(zip(clusterers, costs_df.first(), strict=True))


def compare_silhouettes(
    rows: DataFrame, clusterers: Mapping[Name, Clusterer]
) -> dict[Name, Silhouette]:
    """Compute each clusterer's silhouette in its scaled units. Adjacent clusterers with equal scaling share passes."""
    results = {}
    for scaling, names in groupby(
        clusterers, key=lambda name: clusterers[name].scaling
    ):
        aliases = {name: f"model{index}" for index, name in enumerate(names)}
        scored_df = score_with_clusterers(
            rows, {alias: clusterers[name] for name, alias in aliases.items()}
        )
        silhouettes = compute_silhouettes(
            scored_df,
            scaling.columns,
            [f"{alias}_cluster" for alias in aliases.values()],
        )
        results |= {
            name: silhouettes[f"{alias}_cluster"] for name, alias in aliases.items()
        }
    return results


def _fit_mllib_clusterer(
    vectors: DataFrame, scaling: Scaling, kind: str, clusters: int, seed: int
) -> Clusterer:
    params = {
        "maxIter": ITERATIONS,
        "seed": seed,
        "featuresCol": VECTOR_COLUMN,
        "predictionCol": "cluster",
    }
    return Clusterer.from_mllib(
        _ESTIMATORS[kind](k=clusters, **params).fit(vectors), scaling
    )


def _fit_on_blocks(
    blocks: DataFrame,
    scaling: Scaling,
    candidates: Mapping[Name, tuple[str, int]],
    seed: int,
) -> dict[Name, Clusterer]:
    cluster_counts = {}
    for kind, k in candidates.values():
        if k < 2:
            raise ValueError(f"A clusterer needs at least 2 clusters, not {k}.")
        cluster_counts.setdefault(kind, set()).add(k)
    fitters = {
        KMEANS: _fit_kmeans_on_blocks,
        BISECTING_KMEANS: _fit_bisecting_on_blocks,
    }
    fit_tasks = {
        kind: partial(fitters[kind], blocks, scaling, cluster_counts[kind], seed)
        for kind in cluster_counts
    }
    models = run_concurrently(blocks.sparkSession, fit_tasks)
    return {name: models[kind][k] for name, (kind, k) in candidates.items()}


def _fit_kmeans_on_blocks(
    blocks: DataFrame, scaling: Scaling, counts: set[int], seed: int
) -> dict[int, Clusterer]:
    centers_by_k = run_lloyd_iterations(
        blocks, initialize_centers(blocks, counts, seed), ITERATIONS
    )
    return {
        k: Clusterer(scaling, dict(enumerate(centers.tolist())))
        for k, centers in centers_by_k.items()
    }


def _fit_bisecting_on_blocks(
    blocks: DataFrame, scaling: Scaling, counts: set[int], seed: int
) -> dict[int, Clusterer]:
    models = {
        k: fit_bisecting(blocks, len(scaling.columns), k, ITERATIONS, seed)
        for k in counts
    }
    return {k: Clusterer.from_mllib(model, scaling) for k, model in models.items()}


def _update_centers(scaled_df: DataFrame, clusterer: Clusterer) -> Clusterer:
    """Run one k-means iteration on ``scaled_df``. Empty clusters keep their previous centre."""
    means = compute_cluster_means(
        clusterer.score_scaled(scaled_df), scaled_df.columns, ["cluster"]
    )["cluster"]
    return replace(
        clusterer,
        centers={**clusterer.centers, **{row.number: row.mean for row in means}},
    )
