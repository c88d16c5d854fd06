"""Reference implementations in pandas and NumPy, for checking panel jobs that cannot be expressed in SQL."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rationlens.domain import FEATURE_COLUMNS
from rationlens.models.forecasting import Forecaster
from rationlens.plans.inputs_sql import SCORED_CTE, usable_cte
from tests.comparing import run_sql


def query(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def score_panel(data_dir: str) -> pd.DataFrame:
    """Return usable reports indexed by ``record_id``, with their ratios and the current pretrained model's scores."""
    return query(
        f"WITH {usable_cte()}, {SCORED_CTE} SELECT * FROM scored ORDER BY record_id",
        data_dir,
    ).set_index("record_id")


def index_by_record_id(df: DataFrame) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas().set_index("record_id").sort_index()
    assert pdf.index.is_unique
    return pdf


def trim(texts: pd.Series) -> pd.Series:
    return texts.str.strip(" \t\r\n\N{NO-BREAK SPACE}")


def standardize_features(reports: pd.DataFrame) -> np.ndarray:
    features = reports[list(FEATURE_COLUMNS)].to_numpy()
    has_variance = features.min(axis=0) < features.max(axis=0)
    return features / np.where(has_variance, features.std(axis=0, ddof=1), np.inf)


def sum_squared_distances(points: np.ndarray) -> float:
    """Return the sum of squared distances to the mean."""
    return float(((points - points.mean(axis=0)) ** 2).sum())


def pairwise_distances(points: np.ndarray, centers) -> np.ndarray:
    return np.linalg.norm(
        points[:, None, :] - np.array(list(centers))[None, :, :], axis=2
    )


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette score from all pairwise squared Euclidean distances."""
    scores = []
    cluster_masks = {label: labels == label for label in set(labels)}
    for point, label in zip(points, labels):
        squared_distances = ((points - point) ** 2).sum(axis=1)
        num_neighbours = cluster_masks[label].sum() - 1
        intra_dist = squared_distances[cluster_masks[label]].sum() / max(
            num_neighbours, 1
        )
        inter_dist = min(
            squared_distances[mask].mean()
            for other, mask in cluster_masks.items()
            if other != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_neighbours and max(intra_dist, inter_dist)
            else 0.0
        )
    return float(np.mean(scores))


def auc(positives, negatives) -> float:
    """Compute ROC AUC as the fraction of pairs in which the positive scores higher, counting ties as one half."""
    return float(
        (
            np.sign(np.subtract.outer(np.asarray(positives), np.asarray(negatives))) + 1
        ).mean()
        / 2
    )


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def predict_with_trees(forecaster: Forecaster, reports: pd.DataFrame) -> np.ndarray:
    """Compute the forecaster's predictions by traversing every tree for each report."""
    nodes = {(node.tree_no, node.node_no): node for node in forecaster.nodes}

    def predict_tree(tree_no: int, row: dict) -> float:
        node = nodes[tree_no, 1]
        while node.feature:
            goes_left = (
                node.threshold is not None and row[node.feature] <= node.threshold
            )
            node = nodes[tree_no, 2 * node.node_no + (not goes_left)]
        return node.weight * node.node_value

    tree_ids = sorted({tree_no for tree_no, _ in nodes})
    return np.array(
        [
            sum(predict_tree(tree_no, row) for tree_no in tree_ids)
            for row in reports.to_dict("records")
        ]
    )


def is_within_rank_tolerance(
    estimate: float, values, percentile: int, tolerance: int = 1
) -> bool:
    """Return whether the estimate is one of the values ranked within ``tolerance`` points of ``percentile``."""
    sorted_values = np.sort(values)
    min_rank = (percentile - tolerance) * len(sorted_values) // 100
    max_rank = -(-(percentile + tolerance) * len(sorted_values) // 100)
    return bool(
        np.isclose(
            sorted_values[max(min_rank, 1) - 1 : max_rank], estimate, rtol=1e-12, atol=0
        ).any()
    )
