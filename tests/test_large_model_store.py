"""Test that models fitted on packed blocks round-trip through the model store."""

import pytest

from rationlens.plans.training import model_store_roundtrip


def test_all_large_model_types_round_trip_unchanged(spark, small_data, as_if_large):
    results = model_store_roundtrip(spark, small_data).collect()
    assert {row.candidate for row in results} == {
        "kmeans",
        "bisecting_kmeans",
        "boosted_trees",
        "random_forest",
    }
    for row in results:
        assert (row.loaded_kind, row.changed_rows) == (row.candidate, 0)
        assert row.mean_after == pytest.approx(row.mean_before)
