"""Tree ensembles as plain lists of nodes, and their evaluation as SQL expressions."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import double_literal, null_to_nan

# Trees are evaluated in batches of about this many nodes, which keeps each generated method small enough for the JVM
# to compile.
NODES_PER_STEP = 180


class TreeNode(NamedTuple):
    """A tree node. Node n branches to 2n if feature <= threshold, otherwise to 2n + 1. Leaves have no feature."""

    tree_no: int
    node_no: int
    feature: str | None
    threshold: float | None
    node_value: float
    weight: float


Tree = Mapping[int, TreeNode]


def group_nodes_by_tree(nodes: Iterable[TreeNode]) -> dict[int, Tree]:
    """Group nodes into trees sorted by tree number, each mapping node numbers to nodes."""
    trees = defaultdict(dict)
    for node in nodes:
        trees[node.tree_no][node.node_no] = node
    return dict(sorted(trees.items()))


def resolve_decision_node(tree: Tree, node_no: int) -> TreeNode:
    """Return the first leaf or threshold split at or below a node. Splits without a threshold always branch right."""
    while tree[node_no].feature is not None and tree[node_no].threshold is None:
        node_no = 2 * node_no + 1
    return tree[node_no]


def with_leaf_sum(
    df: DataFrame, nodes: Sequence[TreeNode], output_column: str
) -> DataFrame:
    """Add a column with the weighted sum of each row's leaf values across all trees."""
    input_columns = _build_input_columns(nodes)
    df = df.withColumns({**input_columns, output_column: lit(0.0)})
    for trees in _batch_trees(nodes):
        tree_exprs = [
            _tree_to_sql(
                tree, lambda leaf: double_literal(leaf.weight * leaf.node_value)
            )
            for tree in trees
        ]
        df = with_computed_columns(
            df, {output_column: expr(" + ".join([output_column, *tree_exprs]))}
        )
    return df.drop(*input_columns)


def with_leaf_sums(
    df: DataFrame,
    nodes: Sequence[TreeNode],
    output_columns: Sequence[str],
    values_fn: Callable[[TreeNode], Sequence[float]],
) -> DataFrame:
    """Add multiple columns of leaf value sums, traversing each tree only once."""
    input_columns = _build_input_columns(nodes)
    df = df.withColumns({**input_columns, **dict.fromkeys(output_columns, lit(0.0))})
    for trees in _batch_trees(nodes):
        leaf_indices, terms = {}, {name: [name] for name in output_columns}
        for index, tree in enumerate(trees):
            leaves = [node for node in tree.values() if node.feature is None]
            leaf_indices[f"_leaf_{index}"] = expr(
                _tree_to_sql(tree, {leaf: str(i) for i, leaf in enumerate(leaves)}.get)
            )
            for name, leaf_values in zip(
                output_columns, zip(*map(values_fn, leaves)), strict=True
            ):
                terms[name].append(
                    f"array({', '.join(map(double_literal, leaf_values))})[_leaf_{index}]"
                )
        sums = {name: expr(" + ".join(parts)) for name, parts in terms.items()}
        df = with_computed_columns(with_computed_columns(df, leaf_indices), sums).drop(
            *leaf_indices
        )
    return df.drop(*input_columns)


def _build_input_columns(nodes: Iterable[TreeNode]) -> dict[str, Column]:
    features = sorted({node.feature for node in nodes if node.feature})
    return {f"_{feature}": null_to_nan(f"`{feature}`") for feature in features}


def _batch_trees(nodes: Iterable[TreeNode]) -> Iterator[list[Tree]]:
    batch = []
    for tree in group_nodes_by_tree(nodes).values():
        if batch and sum(map(len, batch)) + len(tree) > NODES_PER_STEP:
            yield batch
            batch = []
        batch.append(tree)
    yield batch


def _tree_to_sql(
    tree: Tree, leaf_to_sql: Callable[[TreeNode], str], node_no: int = 1
) -> str:
    node = resolve_decision_node(tree, node_no)
    if node.feature is None:
        return leaf_to_sql(node)
    left, right = (
        _tree_to_sql(tree, leaf_to_sql, 2 * node.node_no + side) for side in (0, 1)
    )
    return f"if(`_{node.feature}` <= {double_literal(node.threshold)}, {left}, {right})"
