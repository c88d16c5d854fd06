"""K-means on packed blocks of points, for datasets too large to cache efficiently as vectors.

Each pass scans all points and aggregates a few statistics per cluster. Fits with different values of k share passes.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rationlens.models.blocks import register_module_by_value, summed, uniform, unpack

register_module_by_value(__name__)

# MLlib's defaults for k-means|| initialization steps, local iterations on the candidates and convergence tolerance.
INIT_STEPS = 2
CANDIDATE_ITERATIONS = 30
TOLERANCE = 1e-4


def initialize_centers(
    blocks: DataFrame, counts: Collection[int], seed: int
) -> dict[int, np.ndarray]:
    """Choose initial centres for each k with k-means||, returning fewer only if there are fewer than k distinct points.

    Each step samples candidates in proportion to their squared distance from the existing ones. Each candidate is then
    weighted by the number of points closest to it.
    """
    sampled_points, max_k, step = _sample_candidates(blocks, [], 1, 0), max(counts), 1
    while step <= INIT_STEPS or len(sampled_points) < max_k:
        if not (
            new_points := [
                point
                for point in _sample_candidates(blocks, sampled_points, 2 * max_k, step)
                if point not in sampled_points
            ]
        ):
            break
        sampled_points, step = sampled_points + new_points, step + 1
    candidates = np.array(sampled_points)
    weights = _compute_cluster_sums(blocks, [candidates])[0][:, 0]
    return {k: _reduce_candidates(candidates, weights, k, seed) for k in counts}


def run_lloyd_iterations(
    blocks: DataFrame, initial_centers: Mapping[int, np.ndarray], max_iterations: int
) -> dict[int, np.ndarray]:
    """Run Lloyd's algorithm on several sets of initial centres at once. Empty clusters keep their previous centre."""
    centers = dict(initial_centers)
    unconverged = list(initial_centers)
    for _ in range(max_iterations):
        cluster_sums = dict(
            zip(
                unconverged,
                _compute_cluster_sums(blocks, [centers[k] for k in unconverged]),
                strict=True,
            )
        )
        for k, sums in cluster_sums.items():
            new_centers = np.divide(
                sums[:, 1:], sums[:, :1], out=centers[k].copy(), where=sums[:, :1] > 0
            )
            if np.linalg.norm(new_centers - centers[k], axis=1).max() <= TOLERANCE:
                unconverged.remove(k)
            centers[k] = new_centers
        if not unconverged:
            break
    return centers


def sums_by_label(
    labels: np.ndarray, num_labels: int, figures: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row per label with its point count followed by its sum of each array in ``figures``."""
    return np.column_stack(
        [np.bincount(labels, weights, num_labels) for weights in (None, *figures)]
    )


def _find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    # Shift the origin close to the centres to limit precision loss in the dot products when a feature is far from 0.
    origin = np.take_along_axis(centers, np.abs(centers).argmin(axis=0)[None], axis=0)
    shifted_centers = centers - origin
    relative_distances = (points.T - origin) @ (-2 * shifted_centers.T)
    relative_distances += (shifted_centers**2).sum(axis=1)
    return relative_distances.argmin(axis=1)


def _compute_cluster_sums(
    blocks: DataFrame, center_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute ``sums_by_label`` for each set of centres in a single pass, assigning points to their nearest centre."""

    def aggregate_block(keys: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                sums_by_label(
                    _find_nearest_centers(points, centers), len(centers), points
                )
                for centers in center_sets
            ]
        )

    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    return np.split(
        summed(blocks, (end_offsets[-1], 1 + center_sets[0].shape[1]), aggregate_block),
        end_offsets[:-1],
    )


def _sample_candidates(
    blocks: DataFrame, existing_candidates: list[tuple], sample_size: int, step: int
) -> list[tuple]:
    """Select up to ``sample_size`` points by weighted reservoir sampling (lowest random ranks), then deduplicate."""
    centers = np.array(existing_candidates)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir = []
        for keys, points in unpack(batches):
            with np.errstate(all="ignore"):
                squared_distances = (
                    (
                        (points - centers.T[:, _find_nearest_centers(points, centers)])
                        ** 2
                    ).sum(axis=0)
                    if existing_candidates
                    else 1.0
                )
                ranks = -np.log1p(-uniform(keys, step)) / squared_distances
            indices = np.argpartition(ranks, min(sample_size, len(keys)) - 1)[
                :sample_size
            ]
            reservoir += [
                (ranks[index], points[:, index].tolist())
                for index in indices
                if ranks[index] < np.inf
            ]
            reservoir = sorted(reservoir)[:sample_size]
        if reservoir:
            yield pa.RecordBatch.from_pylist(
                [{"ticket": rank, "point": point} for rank, point in reservoir]
            )

    ranked_df = blocks.mapInArrow(
        sample_partition, "ticket double, point array<double>"
    ).orderBy("ticket", "point")
    return list(dict.fromkeys(tuple(row.point) for row in ranked_df.take(sample_size)))


def _reduce_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Reduce candidates to ``k`` centres with weighted k-means++ and Lloyd's algorithm, rescaling to avoid overflow."""
    if len(candidates) <= k:
        return candidates
    candidates = np.nan_to_num(candidates)
    scale = np.abs(candidates).max()
    rng = np.random.default_rng(abs(seed))
    candidates = candidates / scale

    def compute_squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((candidates[:, None] - centers) ** 2).sum(axis=2)

    selected_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    while len(selected_indices) < k:
        sampling_weights = (
            weights
            * compute_squared_distances(candidates[selected_indices]).min(axis=1)
            + np.finfo(float).tiny
        )
        sampling_weights[selected_indices] = 0
        selected_indices.append(
            rng.choice(
                len(sampling_weights), p=sampling_weights / sampling_weights.sum()
            )
        )
    centers = candidates[selected_indices]
    for _ in range(CANDIDATE_ITERATIONS):
        labels = compute_squared_distances(centers).argmin(axis=1)
        for cluster_id in np.unique(labels[weights > 0]):
            centers[cluster_id] = np.average(
                candidates, axis=0, weights=weights * (labels == cluster_id)
            )
    return centers * scale
