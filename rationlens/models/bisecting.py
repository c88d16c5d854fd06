"""Bisecting k-means on packed blocks of points, for datasets too large to cache efficiently as vectors.

Cluster n splits into 2n and 2n + 1. Each pass routes every point down the current tree, so no assignments are stored.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import BisectingKMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession

from rationlens.models.blocks import summed
from rationlens.models.folders import build_model_metadata, write_model_folder
from rationlens.models.kmeans import sums_by_label
from rationlens.models.vectors import VECTOR_COLUMN
from rationlens.sources.scratch import new_scratch_path
from rationlens.sources.tables import create_small_df

_NODE_SCHEMA = "index int, size bigint, center array<double>, norm double, cost double, height double, children array<int>"


class _Cluster(NamedTuple):
    records: int
    mean: list[float]
    variance: float


def fit_bisecting(
    blocks: DataFrame, num_features: int, k: int, max_iter: int, seed: int
) -> BisectingKMeansModel:
    """Bisect clusters level by level, largest first, until there are ``k`` leaves or none can be split."""
    rng = np.random.default_rng(abs(seed))
    global_mean = _summarize_clusters(blocks, {1: [0.0] * num_features})[1].mean
    tree, attempted = _summarize_clusters(blocks, {1: global_mean}), set()
    while remaining_splits := k - 1 - len(tree) // 2:
        divisible = [
            node_id
            for node_id, cluster in tree.items()
            if node_id not in attempted and cluster.variance > np.finfo(float).eps
        ]
        parents = sorted(
            divisible,
            key=lambda node_id: (node_id.bit_length(), -tree[node_id].records, node_id),
        )[:remaining_splits]
        if not parents:
            break
        attempted.update(parents)
        child_centers = {}
        for node_id in parents:
            noise = (
                1e-4
                * (math.hypot(*tree[node_id].mean) or 1.0)
                * rng.random(num_features)
            )
            child_centers |= {
                2 * node_id: (tree[node_id].mean - noise).tolist(),
                2 * node_id + 1: (tree[node_id].mean + noise).tolist(),
            }
        for _ in range(max_iter):
            stats = _summarize_clusters(blocks, _cluster_means(tree) | child_centers)
            children = {
                node_id: stats[node_id]
                for node_id in child_centers
                if all(child_id in stats for child_id in _child_ids(node_id // 2))
            }
            if not children or _cluster_means(children) == child_centers:
                break
            child_centers = _cluster_means(children)
        tree |= children
    params = {
        "k": k,
        "maxIter": max_iter,
        "seed": seed,
        "featuresCol": VECTOR_COLUMN,
        "predictionCol": "cluster",
    }
    return _to_mllib_model(blocks.sparkSession, tree, params)


def _child_ids(node_id: int) -> tuple[int, int]:
    return 2 * node_id, 2 * node_id + 1


def _cluster_means(clusters: Mapping[int, _Cluster]) -> dict[int, list[float]]:
    return {node_id: cluster.mean for node_id, cluster in clusters.items()}


def _summarize_clusters(
    blocks: DataFrame, tree: Mapping[int, Sequence[float]]
) -> dict[int, _Cluster]:
    """Route each point to the nearer center at every split and return statistics for the non-empty leaves."""
    node_ids = sorted(tree)
    centers = np.array([tree[node_id] for node_id in node_ids])

    def summarize_block(keys: np.ndarray, points: np.ndarray) -> np.ndarray:
        labels = np.zeros(len(keys), np.intp)
        for left in range(1, len(node_ids), 2):
            normal = centers[left + 1] - centers[left]
            midpoint = (centers[left + 1] + centers[left]) / 2
            parent = node_ids.index(node_ids[left] // 2)
            labels += (labels == parent) * (
                left - parent + (normal @ points > normal @ midpoint)
            )
        sq_distances = sum(
            (feature - center.take(labels)) ** 2
            for feature, center in zip(points, centers.T, strict=True)
        )
        return sums_by_label(labels, len(node_ids), [*points, sq_distances])

    stats = {}
    for node_id, (count, *sums, cost) in zip(
        node_ids,
        summed(blocks, (len(node_ids), len(tree[1]) + 2), summarize_block).tolist(),
    ):
        if count:
            mean = [total / count for total in sums]
            offset = math.dist(mean, tree[node_id])
            stats[node_id] = _Cluster(
                int(count), mean, max(0.0, cost / count - offset * offset)
            )
    return stats


def _to_mllib_model(
    spark: SparkSession, tree: Mapping[int, _Cluster], params: dict
) -> BisectingKMeansModel:
    """Convert the tree to an MLlib model, which indexes leaves from 0 upwards and internal nodes from -1 downwards."""
    leaves = sorted((node_id for node_id in tree if 2 * node_id not in tree), key=bin)
    mllib_index = {node_id: i for i, node_id in enumerate(leaves)}
    mllib_index |= {
        node_id: -i for i, node_id in enumerate(sorted(tree.keys() - mllib_index), 1)
    }
    nodes = []
    costs = {
        node_id: cluster.records * cluster.variance for node_id, cluster in tree.items()
    }
    for node_id, cluster in tree.items():
        children = [child_id for child_id in _child_ids(node_id) if child_id in tree]
        height = max(
            (math.dist(cluster.mean, tree[child_id].mean) for child_id in children),
            default=0.0,
        )
        node_stats = (
            cluster.records,
            cluster.mean,
            math.hypot(*cluster.mean),
            costs[node_id],
            height,
        )
        nodes.append(
            (
                mllib_index[node_id],
                *node_stats,
                [mllib_index[child_id] for child_id in children],
            )
        )
    nodes_df = create_small_df(spark, nodes, _NODE_SCHEMA).withColumn(
        "center", array_to_vector("center")
    )
    metadata = {
        "class": "org.apache.spark.mllib.clustering.BisectingKMeansModel",
        "version": "3.0",
        "rootId": mllib_index[1],
        "distanceMeasure": "euclidean",
        "trainingCost": sum(costs[node_id] for node_id in leaves),
    }
    path = new_scratch_path(spark, "splits")
    write_model_folder(
        spark,
        f"{path}/data",
        json.dumps(metadata),
        data=MLUtils.convertVectorColumnsFromML(nodes_df, "center"),
    )
    write_model_folder(
        spark,
        path,
        build_model_metadata(spark, "clustering.BisectingKMeansModel", params),
    )
    return BisectingKMeansModel.load(path)
