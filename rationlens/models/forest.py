"""Histogram-based random forest for datasets too large to cache efficiently as vectors.

Each tree has its own bootstrap sample of the reports, aggregated into grid cells that hold the sufficient statistics
for training. All trees are then grown together, one level per pass over the cells.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rationlens.models.blocks import (
    BLOCK_SCHEMA,
    block_tasks,
    cached_blocks,
    sampling_key,
    pack,
    register_module_by_value,
    summed,
    uniform,
)
from rationlens.models.grid import BINS, BinGrid
from rationlens.models.trees import TreeNode

register_module_by_value(__name__)

# CDF of Poisson(1), the distribution of the number of times a report appears in a bootstrap sample.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))

# Reports sampled per task to detect skew. This only affects partitioning; the trees are trained on all reports.
SAMPLED_PER_TASK = 1_000


def bootstrap_counts(keys: np.ndarray, tree_id: int) -> np.ndarray:
    """Return the number of times each report appears in a tree's bootstrap sample."""
    return np.searchsorted(_POISSON_CDF, uniform(keys, tree_id))


def grow_forest(
    reports: DataFrame, grid: BinGrid, num_trees: int, max_depth: int, seed: int
) -> list[TreeNode]:
    """Fit a forest that predicts ``offtake``. Each node uses the best split among a random third of the predictors."""
    predictors = list(grid.cuts)
    rng = np.random.default_rng(abs(seed))
    nodes, splits_by_level, active_nodes = [], [], range(num_trees)
    with cached_blocks(
        _aggregate_bootstrap_samples(reports, grid, num_trees, seed)
    ) as cells:
        # Nodes in a level are indexed across all trees. Node n has children 2n and 2n + 1 in the next level.
        for level in range(max_depth):
            histograms, children = (
                _compute_histograms(cells, splits_by_level, num_trees, len(predictors)),
                [],
            )
            split_features, split_bins = np.zeros(len(histograms), int), np.full(
                len(histograms), BINS
            )
            for node_index in active_nodes:
                feature_subset = rng.permutation(len(predictors))[
                    : math.ceil(len(predictors) / 3)
                ]
                counts, label_sums = histograms[node_index][:, feature_subset]
                tree_id, node_no, feature, threshold = (
                    node_index >> level,
                    2**level + node_index % 2**level,
                    None,
                    None,
                )
                if split := _find_best_split(counts, label_sums):
                    subset_index, split_bins[node_index], child_means = split
                    split_features[node_index], feature = (
                        feature_subset[subset_index],
                        predictors[feature_subset[subset_index]],
                    )
                    threshold = grid.upper_edge(feature, split_bins[node_index])
                    children += [2 * node_index, 2 * node_index + 1]
                    if level == max_depth - 1:
                        nodes += [
                            (tree_id, 2 * node_no + child_offset, None, None, mean)
                            for child_offset, mean in enumerate(child_means)
                        ]
                if counts.any():
                    nodes.append(
                        (
                            tree_id,
                            node_no,
                            feature,
                            threshold,
                            float(label_sums[0].sum() / counts[0].sum()),
                        )
                    )
            splits_by_level, active_nodes = [
                *splits_by_level,
                (split_features, split_bins),
            ], children
    nonempty_trees = {tree_id for tree_id, *_ in nodes}
    return sorted(TreeNode(*node, 1 / len(nonempty_trees)) for node in nodes)


def _aggregate_bootstrap_samples(
    reports: DataFrame, grid: BinGrid, num_trees: int, seed: int
) -> DataFrame:
    """Aggregate reports into blocks of cells with two statistics per tree: bootstrap count and total offtake."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            cell_ids, keys, offtake = (
                column.to_numpy()
                for column in pa.Table.from_batches(partition_batches).columns
            )
            unique_cell_ids, cell_indices = np.unique(cell_ids, return_inverse=True)
            sums = np.empty((num_trees, 2, len(unique_cell_ids)))
            for tree_id in range(num_trees):
                counts = bootstrap_counts(keys, tree_id)
                sums[tree_id] = np.bincount(cell_indices, counts), np.bincount(
                    cell_indices, counts * offtake
                )
            yield from pack(unique_cell_ids, sums.reshape(2 * num_trees, -1))

    binned_df = grid.with_bins(reports).select(
        grid.cell.cast("long").alias("cell"), sampling_key(seed), "offtake"
    )
    num_partitions = block_tasks(reports, grid.records)
    # Partition by cell, salting skewed cells to spread their reports across all partitions.
    salt = when(
        col("cell").isin(_find_skewed_cells(reports, grid, num_partitions, seed)),
        col("key"),
    )
    return binned_df.repartition(num_partitions, "cell", salt).mapInArrow(
        aggregate_partition, BLOCK_SCHEMA
    )


def _find_skewed_cells(
    reports: DataFrame, grid: BinGrid, num_partitions: int, seed: int
) -> list[int]:
    """Return the cells estimated to exceed a tenth of a partition. There are at most about ten per partition."""
    sample_df = reports.sample(
        fraction=min(1.0, SAMPLED_PER_TASK * num_partitions / grid.records), seed=seed
    )
    cell_counts_df = grid.with_bins(sample_df).groupBy(grid.cell).count()
    return [
        cell_id
        for cell_id, _ in cell_counts_df.where(
            col("count") > SAMPLED_PER_TASK // 10
        ).collect()
    ]


def _compute_histograms(
    cells: DataFrame,
    splits_by_level: Sequence[Sequence[np.ndarray]],
    num_trees: int,
    num_features: int,
) -> np.ndarray:
    """Compute bootstrap counts and offtake sums by predictor and bin for each node in the next level."""
    nodes_per_tree = 2 ** len(splits_by_level)
    shape = num_trees * nodes_per_tree, 2, num_features, BINS

    def aggregate_block(cell_ids: np.ndarray, cell_stats: np.ndarray) -> np.ndarray:
        bins = np.array(
            [
                cell_ids // BINS**feature_index % BINS
                for feature_index in range(num_features)
            ]
        )
        histograms = np.zeros(shape)
        cell_indices = np.arange(len(cell_ids))
        for tree_id, tree_histograms in enumerate(np.split(histograms, num_trees)):
            node_indices = np.full(len(cell_ids), tree_id)
            for split_features, split_bins in splits_by_level:
                node_indices = 2 * node_indices + (
                    bins[split_features[node_indices], cell_indices]
                    > split_bins[node_indices]
                )
            for feature_index, flat_indices in enumerate(
                (node_indices - tree_id * nodes_per_tree) * BINS + bins
            ):
                for stat_index, weights in enumerate(
                    cell_stats[2 * tree_id : 2 * tree_id + 2]
                ):
                    tree_histograms[:, stat_index, feature_index] = np.bincount(
                        flat_indices, weights, nodes_per_tree * BINS
                    ).reshape(nodes_per_tree, BINS)
        return histograms

    return summed(cells, shape, aggregate_block)


def _find_best_split(
    counts: np.ndarray, label_sums: np.ndarray
) -> tuple[int, int, list[float]] | None:
    """Return the best split as (predictor index, last left bin, child means), or None if none reduces squared error."""

    def compute_child_sums(histogram: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                histogram.cumsum(axis=1)[:, :-1],
                histogram[:, ::-1].cumsum(axis=1)[:, -2::-1],
            ]
        )

    child_counts = compute_child_sums(counts)
    child_means = compute_child_sums(label_sums) / np.maximum(child_counts, 1)
    # The gain is proportional to the square of this score.
    split_scores = np.sqrt(child_counts[0] * child_counts[1]) * np.abs(
        child_means[0] - child_means[1]
    )
    feature_index, split_bin = map(
        int, np.unravel_index(split_scores.argmax(), split_scores.shape)
    )
    return (
        (feature_index, split_bin, child_means[:, feature_index, split_bin].tolist())
        if split_scores[feature_index, split_bin] > 0
        else None
    )
