"""Test random forests trained on aggregated bootstrap samples."""

import numpy as np
import pytest

from rationlens.models.blocks import sampling_key
from rationlens.models.forest import bootstrap_counts, grow_forest
from rationlens.models.grid import fit_bin_grid
from rationlens.models.trees import group_nodes_by_tree
from rationlens.plans.forecasts import rolling_origin_backtest
from rationlens.plans.inputs import load_usable_reports


def test_each_tree_draws_independent_poisson_sample():
    first_counts, second_counts = (
        bootstrap_counts(np.arange(200_000), tree_id) for tree_id in (0, 1)
    )
    assert (
        first_counts.mean(),
        first_counts.var(),
        (first_counts == 0).mean(),
    ) == pytest.approx((1, 1, np.exp(-1)), abs=0.02)
    assert abs(np.corrcoef(first_counts, second_counts)[0, 1]) < 0.01


def test_nodes_match_mean_and_best_split_of_bootstrap_sample(spark, small_data):
    usable_df = load_usable_reports(spark, small_data)
    grid = fit_bin_grid(usable_df)
    reports = usable_df.select("*", sampling_key(7)).toPandas()
    trees = group_nodes_by_tree(grow_forest(usable_df, grid, 3, 3, 7))

    def compute_split_sse(rows, feature, cut):
        return (
            (
                rows.offtake
                - rows.offtake.groupby(rows[feature] <= cut).transform("mean")
            )
            ** 2
        ).sum()

    def assert_valid_subtree(tree, node_id, rows):
        _, _, feature, threshold, value, weight = tree[node_id]
        assert (value, weight) == pytest.approx((rows.offtake.mean(), 1 / 3))
        if feature:
            min_sse = min(
                compute_split_sse(rows, feature, cut) for cut in grid.cuts[feature]
            )
            assert compute_split_sse(rows, feature, threshold) == pytest.approx(min_sse)
            assert_valid_subtree(tree, 2 * node_id, rows[rows[feature] <= threshold])
            assert_valid_subtree(tree, 2 * node_id + 1, rows[rows[feature] > threshold])

    assert [max(tree).bit_length() for tree in trees.values()] == [4, 4, 4]
    for tree_id, tree in trees.items():
        sample_index = reports.index.repeat(
            bootstrap_counts(reports.key.to_numpy(), tree_id)
        )
        assert_valid_subtree(tree, 1, reports.loc[sample_index].reset_index(drop=True))


def test_large_backtest_beats_mean_baseline(spark, medium_data, as_if_large):
    trials = rolling_origin_backtest(spark, medium_data, cutoffs=[104]).collect()
    assert len(trials) == 2 and all(
        trial.rmse <= 0.9 * trial.baseline_rmse for trial in trials
    )
