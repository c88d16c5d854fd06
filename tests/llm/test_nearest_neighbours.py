import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rationlens.llm import graph_search
from rationlens.llm.graph_search import (
    exact_neighbours,
    find_nearest_neighbours,
    recall,
    search,
)
from rationlens.llm.neighbour_graph import VectorMessageCodec, build_graph
from rationlens.llm.queries import nearest_embeddings
from rationlens.llm.ragged import Ragged
from rationlens.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_sample_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    rows: list[tuple], queries: list[tuple], k: int = 10
) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return expected


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return random vectors, a tight cluster far from the origin, and one vector repeated in a third of the rows."""
    rng = np.random.default_rng(0)
    groups = (
        rng.normal(size=(2500, 12)),
        1e6 + 1e-3 * rng.normal(size=(500, 12)),
        np.full((1500, 12), 0.1),
    )
    return list(enumerate(rng.permutation(np.concatenate(groups)).tolist()))


@pytest.fixture(scope="module")
def graph(spark, rows):
    return build_graph(
        create_small_df(spark, rows, SCHEMA), degree=12, components_per_block=4000
    )


def test_nn_descent_finds_most_true_neighbours(graph):
    vectors = np.array(
        [row.embedding for row in graph.vectors.orderBy("node").collect()]
    )
    assert len(vectors) == 3001
    adjacency = dict(graph.circles.collect())
    nearest = {
        node: np.linalg.norm(vectors - vectors[node], axis=1).argsort()[1:6]
        for node in range(300)
    }
    assert (
        np.mean(
            [
                neighbour in adjacency[node]
                for node in nearest
                for neighbour in nearest[node]
            ]
        )
        > 0.85
    )


def test_codec_quantizes_only_vectors_with_distant_neighbours():
    vectors = (
        np.random.default_rng(0).normal(size=(4, 64))
        * np.array([1, 1e-320, 1e300, 1])[:, None]
    )
    radii = np.array([10, 10, np.inf, 0.1], np.float32)
    codec = VectorMessageCodec(64, np.float64)
    packed = codec.pack(
        np.arange(4), radii, vectors, Ragged(np.zeros(4, int), np.arange(5))
    )
    messages = pa.concat_tables(
        pa.table(list(batch), ["block", *codec.layout.dtypes]) for batch in packed
    )
    nodes, _, decoded, error_bounds = codec.unpack(messages)
    assert nodes.tolist() == [0, 1, 2, 3] and (error_bounds > 0).tolist() == [
        True,
        True,
        True,
        False,
    ]
    assert all(
        math.dist(*pair) <= bound
        for *pair, bound in zip(vectors, decoded, error_bounds)
    )


def test_distinguishes_vectors_with_identical_quantized_values(spark):
    vectors = 1e6 + np.random.default_rng(0).normal(size=(1500, 8))
    graph = build_graph(
        create_small_df(spark, enumerate(vectors.tolist()), SCHEMA), degree=12
    )
    adjacency = dict(graph.circles.collect())
    node_vectors = np.array([row[1] for row in sorted(graph.vectors.collect())])
    nearest = {
        node: np.linalg.norm(node_vectors - node_vectors[node], axis=1).argsort()[1:6]
        for node in range(300)
    }
    assert (
        np.mean(
            [
                neighbour in adjacency[node]
                for node in nearest
                for neighbour in nearest[node]
            ]
        )
        > 0.85
    )


def test_narrow_beam_reaches_90_percent_recall_for_indexed_and_new_queries(
    spark, graph, rows
):
    query_rows = rows[:40] + list(
        enumerate(np.random.default_rng(1).normal(size=(20, 12)).tolist(), 10_000)
    )
    queries_df = create_small_df(spark, query_rows, SCHEMA)
    exact_df = exact_neighbours(graph, queries_df)
    assert_same_rows(exact_df, brute_force_knn(rows, query_rows))
    approx_df = search(graph, queries_df, beam=60).cache()
    assert (
        recall(approx_df, exact_df) >= 0.9
        and recall(approx_df, exact_df.where("query_id >= 10000")) >= 0.9
    )


def test_beam_width_doubles_until_recall_is_met_on_large_graph(
    spark, monkeypatch, graph, rows
):
    queries_df = create_small_df(spark, rows[:6], SCHEMA)
    search_calls = []
    expected = brute_force_knn(rows, rows[:6])
    expected_df = create_small_df(
        spark, expected, "query_id long, rank int, vec_id long, score double"
    )

    def fake_search(_, query_batch_df, *, k, beam):
        search_calls.append((beam, query_batch_df.count()))
        return expected_df.where(f"rank <= {k if beam >= 25_600 else k // 2}")

    monkeypatch.setattr(
        graph_search, "build_graph", lambda *_, **__: replace(graph, size=10**7)
    )
    monkeypatch.setattr(graph_search, "search", fake_search)
    assert_same_rows(
        find_nearest_neighbours(
            create_small_df(spark, rows, SCHEMA), queries_df, recall_queries=2
        ),
        expected,
    )
    assert [beam for beam, count in search_calls if count == 6] == [400, 25_600]


def test_falls_back_to_exact_search_when_beam_recall_is_low(
    spark, monkeypatch, graph, rows
):
    edgeless_graph = replace(graph, circles=graph.circles.limit(0))
    monkeypatch.setattr(graph_search, "build_graph", lambda *_, **__: edgeless_graph)
    vectors_df = create_small_df(spark, rows, SCHEMA)
    queries_df = create_small_df(spark, rows[:20], SCHEMA)
    assert_same_rows(
        find_nearest_neighbours(vectors_df, queries_df, recall_queries=5),
        brute_force_knn(rows, rows[:20]),
    )


def test_handles_edge_case_rows_ties_and_few_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (5, [1.0, 0.0]),
        (4, [3e38, 0.0]),
    ]
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, 0.0]),
        (13, [1.0, None]),
        (14, [math.nan, 1.0]),
        (15, [math.inf, 1.0]),
    ]
    edge_case_df = create_small_df(
        spark,
        [*valid_rows, valid_rows[1], (6, [2.0]), (None, [1.0, 0.0]), *invalid_rows],
        SCHEMA,
    )
    vectors_df = with_conflicting_columns(
        edge_case_df, "node", "block", "query", "score", "place"
    )
    padded_rows = [*valid_rows, (6, [2.0, 0.0])]
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df),
        brute_force_knn(padded_rows, padded_rows),
    )


@pytest.mark.parametrize("indexed", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, indexed):
    queries_df = create_small_df(spark, [(0, [1.0])], SCHEMA)
    assert (
        find_nearest_neighbours(
            create_small_df(spark, indexed, SCHEMA), queries_df
        ).collect()
        == []
    )


def test_sample_data_matches_brute_force(spark, small_data):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(small_data, "embeddings")
    ]
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0])
    assert_same_rows(nearest_embeddings(spark, small_data), expected)
