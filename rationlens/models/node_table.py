"""Conversion between MLlib's saved node table for a tree ensemble and plain lists of nodes."""

from collections.abc import Iterator, Sequence

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from rationlens.models.trees import Tree, TreeNode, resolve_decision_node
from rationlens.sources.tables import collect_bounded

Ensemble = GBTRegressionModel | RandomForestRegressionModel

NODE_TABLE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
MAX_NODES = 100_000

# MLlib's sentinel for a leaf's children and feature index, and for the category count of a continuous feature.
_NONE = -1


def read_nodes(
    spark: SparkSession, path: str, model: Ensemble, features: Sequence[str]
) -> list[TreeNode]:
    """Read the nodes of the ensemble saved at ``path``, weighted so that the leaf values sum to its prediction.

    Random forest trees with an empty bootstrap sample have learned nothing and are excluded.
    """
    rows = collect_bounded(
        spark.read.schema(NODE_TABLE_SCHEMA).parquet(f"{path}/data"),
        MAX_NODES,
        "tree nodes",
    )
    saved_nodes = {(tree_no, node.id): node for tree_no, node in rows}
    weights = dict(enumerate(model.treeWeights))
    if isinstance(model, RandomForestRegressionModel):
        active_trees = [
            tree_no for tree_no in weights if saved_nodes[tree_no, 0].rawCount
        ] or weights
        weights = dict.fromkeys(active_trees, 1 / len(active_trees))

    def traverse_subtree(
        tree_no: int, mllib_id: int, node_no: int
    ) -> Iterator[TreeNode]:
        node = saved_nodes[tree_no, mllib_id]
        feature = None
        threshold = None
        if node.leftChild != _NONE:
            if node.split.numCategories != _NONE:
                raise ValueError(
                    "Only trees that split on continuous features can be read."
                )
            feature, (threshold,) = (
                features[node.split.featureIndex],
                node.split.leftCategoriesOrThreshold,
            )
            yield from traverse_subtree(tree_no, node.leftChild, 2 * node_no)
            yield from traverse_subtree(tree_no, node.rightChild, 2 * node_no + 1)
        yield TreeNode(
            tree_no, node_no, feature, threshold, node.prediction, weights[tree_no]
        )

    return [node for tree_no in weights for node in traverse_subtree(tree_no, 0, 1)]


def build_node_data(
    tree: Tree,
    features: Sequence[str],
    scale: float,
    node_no: int = 1,
    mllib_id: int = 0,
) -> list[dict]:
    """Build a tree's ``nodeData`` with values multiplied by ``scale``. Each node's stats describe one row of its value."""
    node = resolve_decision_node(tree, node_no)
    value = scale * node.node_value
    left = []
    right = []
    split = (_NONE, [], _NONE)
    if node.feature is not None:
        left = build_node_data(tree, features, scale, 2 * node.node_no, mllib_id + 1)
        right = build_node_data(
            tree, features, scale, 2 * node.node_no + 1, mllib_id + 1 + len(left)
        )
        split = features.index(node.feature), [node.threshold], _NONE
    node_data = {
        "id": mllib_id,
        "prediction": value,
        "impurity": 0.0,
        "impurityStats": [1.0, value, value * value],
        "rawCount": 1,
        "gain": 0.0,
        "leftChild": left[0]["id"] if left else _NONE,
        "rightChild": right[0]["id"] if right else _NONE,
        "split": split,
    }
    return [node_data, *left, *right]
