"""Offtake forecasters: tree ensembles over month, households, price index and rainfall."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from rationlens.domain import PREDICTOR_COLUMNS, SEED
from rationlens.models.forest import grow_forest
from rationlens.models.grid import BINS, BinGrid, fit_bin_grid
from rationlens.models.node_table import read_nodes
from rationlens.models.trees import (
    TreeNode,
    group_nodes_by_tree,
    with_leaf_sum,
    with_leaf_sums,
)
from rationlens.models.vectors import (
    VECTOR_COLUMN,
    is_within_mllib_limit,
    training_vectors,
)
from rationlens.operators.evaluation import rmse
from rationlens.session import run_concurrently
from rationlens.sources.scratch import materialize_with_count, new_scratch_path

Name = TypeVar("Name")

BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"
FORECASTER_KINDS = (BOOSTED_TREES, RANDOM_FOREST)

# The baseline that a forecaster must outperform: always predict the training mean.
MEAN_OFFTAKE = "mean_offtake"

# The kind used for forecasters fitted outside this library.
GIVEN_TREES = "given_trees"

TREES = 20
DEPTH = 5

EFFECT_COLUMNS = tuple(f"{predictor}_effect" for predictor in PREDICTOR_COLUMNS)


@dataclass(frozen=True)
class Forecaster:
    """A tree ensemble over unscaled predictors. For every kind, the prediction is the weighted sum of leaf values."""

    kind: str
    nodes: Sequence[TreeNode]

    def __post_init__(self) -> None:
        unknown_features = {node.feature for node in self.nodes} - {
            None,
            *PREDICTOR_COLUMNS,
        }
        if unknown_features:
            raise ValueError(
                f"The trees split on unknown features: {sorted(unknown_features)}"
            )

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted offtake as ``output_col``, overwriting the column if it exists."""
        return with_leaf_sum(rows, self.nodes, output_col)

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add the ``prediction``, decomposed into a ``baseline`` from the root nodes and one effect per predictor.

        Each split on the decision path attributes the change in node value to the predictor it splits on.
        """
        trees = group_nodes_by_tree(self.nodes)

        def compute_contributions(leaf: TreeNode) -> list[float]:
            tree = trees[leaf.tree_no]
            effects = dict.fromkeys(PREDICTOR_COLUMNS, 0.0)
            node = leaf
            while (parent := tree.get(node.node_no // 2)) and parent.feature:
                effects[parent.feature] += leaf.weight * (
                    node.node_value - parent.node_value
                )
                node = parent
            return [leaf.weight * leaf.node_value, *effects.values()]

        baseline = sum(tree[1].weight * tree[1].node_value for tree in trees.values())
        return with_leaf_sums(
            rows, self.nodes, ["prediction", *EFFECT_COLUMNS], compute_contributions
        ).withColumn("baseline", lit(baseline))


@dataclass(frozen=True)
class ForecasterFits:
    """Training row count and fitted forecasters. ``models`` is empty if there were no training rows."""

    records: int
    models: dict[str, Forecaster]


def constant_forecaster(offtake: float) -> Forecaster:
    """Build a single-leaf forecaster that always predicts ``offtake``."""
    return Forecaster(GIVEN_TREES, [TreeNode(0, 1, None, None, offtake, 1.0)])


def fit_forecasters(
    training: DataFrame, kinds: Sequence[str] = FORECASTER_KINDS, seed: int = SEED
) -> ForecasterFits:
    """Fit one forecaster of each kind concurrently on valid rows."""
    fitters = {
        BOOSTED_TREES: _fit_boosted_trees,
        RANDOM_FOREST: _fit_forest,
        MEAN_OFFTAKE: _fit_mean,
    }
    if unknown_kinds := set(kinds) - set(fitters):
        raise ValueError(
            f"Unknown kinds of forecaster {sorted(unknown_kinds)}; choose from {FORECASTER_KINDS}."
        )
    row_count = training.count()
    if not is_within_mllib_limit(row_count) and RANDOM_FOREST in kinds:
        grid = fit_bin_grid(training)
        fitters[BOOSTED_TREES] = partial(_fit_boosted_trees, grid=grid)
        fitters[RANDOM_FOREST] = partial(_grow_forest, grid=grid)
    fit_tasks = {
        kind: partial(fitters[kind], training, row_count, seed)
        for kind in kinds
        if row_count
    }
    return ForecasterFits(row_count, run_concurrently(training.sparkSession, fit_tasks))


def compare_errors(
    rows: DataFrame, forecasters: Mapping[Name, Forecaster]
) -> tuple[int, dict[Name, float | None]]:
    """Compute the row count and each forecaster's RMSE in a single pass."""
    prediction_cols = [f"_prediction_{index}" for index in range(len(forecasters))]
    rows = rows.select(*PREDICTOR_COLUMNS, "offtake")
    for prediction_col, forecaster in zip(
        prediction_cols, forecasters.values(), strict=True
    ):
        rows = forecaster.predict(rows, prediction_col)
    row_count, *errors = rows.agg(count("*"), *map(rmse, prediction_cols)).first()
    return row_count, dict(zip(forecasters, errors, strict=True))


def _fit_mean(training: DataFrame, records: int, seed: int) -> Forecaster:
    return constant_forecaster(training.agg(avg("offtake")).first()[0])


def _fit_forest(training: DataFrame, records: int, seed: int) -> Forecaster:
    """Fit a random forest with MLlib. Each tree uses its own bootstrap sample of the reports."""
    with training_vectors(training, records, PREDICTOR_COLUMNS, ["offtake"]) as vectors:
        return Forecaster(
            RANDOM_FOREST,
            _fit_trees(RandomForestRegressor(numTrees=TREES), vectors, seed),
        )


def _grow_forest(
    training: DataFrame, records: int, seed: int, grid: BinGrid
) -> Forecaster:
    return Forecaster(RANDOM_FOREST, grow_forest(training, grid, TREES, DEPTH, seed))


def _fit_boosted_trees(
    training: DataFrame, records: int, seed: int, grid: BinGrid | None = None
) -> Forecaster:
    """Fit boosted trees on weighted grid cells, then convert the split thresholds back to original units.

    Boosting does not subsample, so fitting on the cells is equivalent to fitting on the individual reports.
    """
    grid = grid or fit_bin_grid(training)
    cells_df, cell_count = materialize_with_count(grid.cells(training), "cells")
    with training_vectors(
        cells_df, cell_count, grid.columns, ["offtake", "records"], "cell"
    ) as vectors:
        binned_nodes = _fit_trees(
            GBTRegressor(maxIter=TREES, weightCol="records"), vectors, seed
        )
    nodes = [
        (
            node._replace(threshold=grid.upper_edge(node.feature, node.threshold))
            if node.feature
            else node
        )
        for node in binned_nodes
    ]
    return Forecaster(BOOSTED_TREES, nodes)


def _fit_trees(
    estimator: GBTRegressor | RandomForestRegressor, vectors: DataFrame, seed: int
) -> list[TreeNode]:
    estimator.setParams(
        featuresCol=VECTOR_COLUMN,
        labelCol="offtake",
        maxDepth=DEPTH,
        maxBins=BINS,
        seed=seed,
    )
    model = estimator.fit(vectors)
    path = new_scratch_path(vectors.sparkSession, "trees")
    model.save(path)
    return read_nodes(vectors.sparkSession, path, model, PREDICTOR_COLUMNS)
