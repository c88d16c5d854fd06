import math

import numpy as np
import pytest

from rationlens.llm import embedding_dedup
from rationlens.llm.embedding_dedup import find_near_duplicate_vectors
from rationlens.llm.queries import duplicate_embeddings
from rationlens.llm.tables import SCHEMAS
from rationlens.llm.vectors import normalize_rows
from rationlens.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    brute_force_components,
    read_sample_rows,
    with_conflicting_columns,
)


def embeddings(spark, vectors, labels):
    return create_small_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), SCHEMAS["embeddings"]
    )


def expected_rows(vectors, labels) -> list[tuple]:
    unit_vectors = normalize_rows(np.float32(vectors).astype(float))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return [
        (*row, row[0] == row[2])
        for row in brute_force_components(list(range(len(unit_vectors))), adjacency)
    ]


def test_links_only_pairs_above_cosine_threshold(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(6000, 64)))
    orthogonal = rng.normal(size=(6000, 64))
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosine = np.repeat([0.9301, 0.9299], 3000)[:, None]
    vectors = np.concatenate(
        [base, 5 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)]
    )
    linked = [
        row
        for row in find_near_duplicate_vectors(
            embeddings(spark, vectors, [0] * 12_000)
        ).collect()
        if row.n_links
    ]
    assert all(
        row.component_id == row.vec_id % 6000 < 3000 and row.n_links == 1
        for row in linked
    )
    assert len(linked) >= 0.99 * 6000


def make_dense_pairs(count: int) -> np.ndarray:
    """Return vectors with pairwise cosine similarity near 0.8, then a near-duplicate of each just above the threshold."""
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(count, 63)))
    orthogonal = rng.normal(size=(count, 63))
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    offsets = np.concatenate(
        [base, 0.655 * base + math.sqrt(1 - 0.655**2) * orthogonal]
    )
    return np.pad(offsets, [(0, 0), (1, 0)], constant_values=2)


@pytest.mark.parametrize("pairs", [4000, 30])
def test_finds_pairs_in_dense_region_with_many_pivots(spark, monkeypatch, pairs):
    # Use as many pivots as this region would get in a much larger table.
    monkeypatch.setattr(embedding_dedup, "PIVOTS_PER_ROOT", 35)
    vectors = make_dense_pairs(4000)[: 4000 + pairs]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors, [0] * len(vectors))
    )
    component_by_id = dict(result_df.select("vec_id", "component_id").collect())
    assert (
        np.mean(
            [
                component_by_id[vec_id] == component_by_id[4000 + vec_id]
                for vec_id in range(pairs)
            ]
        )
        >= 0.98
    )


def test_falls_back_to_all_pairs_when_index_recall_is_low(spark):
    vectors = make_dense_pairs(300)
    labels = [0, 1] * 300
    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors, labels), described_by=2, members_per_block=100
    )
    assert_same_rows(result_df, expected_rows(vectors, labels))


def test_splitting_skewed_groups_preserves_links(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=32)
    noise_scales = np.repeat([0, 0.08, 0.25], [100, 200, 100])[:, None]
    arc = np.pad(
        np.stack([np.cos(np.arange(12) / 4), np.sin(np.arange(12) / 4)], axis=1),
        [(0, 0), (0, 30)],
    )
    vectors = np.concatenate(
        [
            centre + noise_scales * rng.normal(size=(400, 32)),
            arc,
            rng.normal(size=(200, 32)),
        ]
    )
    vectors, labels = (
        rng.permutation(vectors),
        rng.choice(2, len(vectors), p=[0.9, 0.1]).tolist(),
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors, labels), members_per_block=40
    )
    assert_same_rows(result_df, expected_rows(vectors, labels))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [1.0, 0.0], 1),
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
    ]
    duplicates = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (4, [3e38, 1e37], 1),
        (5, [1e-40], 1),
    ]
    df = with_conflicting_columns(
        create_small_df(spark, rows + duplicates, SCHEMAS["embeddings"]),
        "item",
        "node",
        "digest",
        "kept",
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 3, row[0] == 3) for row in duplicates
    ]
    assert_same_rows(find_near_duplicate_vectors(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_small_df(spark, [], SCHEMAS["embeddings"])
        ).collect()
        == []
    )


def test_sample_data_matches_brute_force(spark, small_data):
    _, vectors, labels = zip(
        *sorted(
            tuple(row.values()) for row in read_sample_rows(small_data, "embeddings")
        )
    )
    assert_same_rows(
        duplicate_embeddings(spark, small_data), expected_rows(vectors, labels)
    )
