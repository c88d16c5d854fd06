"""Approximate nearest neighbour search over a neighbour graph, with recall measured against brute force.

Each query keeps a beam of the nearest nodes seen so far. Each iteration greedily expands the unvisited beam nodes of
all queries at once. Query vectors are shuffled to the candidates' blocks, which return only the nearest candidates.
"""

import logging
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from rationlens.llm.neighbour_graph import (
    DEGREE,
    NeighbourGraph,
    block_of,
    build_graph,
    top_k_per_key,
    collect_lists_by_key,
    find_node_positions,
)
from rationlens.llm.ragged import Ragged, concat_ranges, run_offsets
from rationlens.llm.tasks import Columns, map_cogroups, map_whole_groups
from rationlens.llm.vectors import as_matrix, is_valid_embedding
from rationlens.operators.ranking import top_n_per_group
from rationlens.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

BEAM_WIDTH = 400
# Maximum number of queries scored against a block of nodes in one task.
QUERIES_PER_BLOCK = 2048

_ENTRY_NODES = 32
_BEAM_SCHEMA = "query long, nodes array<long>, distances array<double>"


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    target_recall: float = 0.95,
    recall_queries: int = 100,
    beam: int = BEAM_WIDTH,
) -> DataFrame:
    """Index the embeddings and ``search`` them, doubling the beam width until the target recall is reached.

    Recall is measured against brute force over all rows, for a sample of at most ``recall_queries`` queries. If it
    still falls short with a beam that costs as much as brute force, all queries fall back to ``exact_neighbours``.
    A result whose measured recall is below the target is never returned.
    """
    graph = build_graph(embeddings, copies_kept=k + 1)
    valid_queries = queries.where(is_valid_embedding()).select("vec_id", "embedding")
    sample = materialize(
        valid_queries.orderBy(xxhash64("vec_id")).limit(recall_queries),
        "sampled_queries",
    )
    exact = materialize(exact_neighbours(graph, sample, k=k), "exact_neighbours")

    def meets_target_recall(results: DataFrame, width: int) -> bool:
        measured_recall = recall(results, exact)
        log.info("A beam of %d has a recall of %.3f.", width, measured_recall)
        return measured_recall >= target_recall

    for attempt, width in enumerate(_beam_widths(max(beam, k + 1), graph.size)):
        # After the first attempt fails, validate each wider beam on the sample before paying for a full search.
        if attempt and not meets_target_recall(
            search(graph, sample, k=k, beam=width), width
        ):
            continue
        results = materialize(search(graph, queries, k=k, beam=width), "neighbours")
        if meets_target_recall(results, width):
            return results
    log.warning(
        "No beam reaches the recall of %.3f, so all queries are answered by brute force.",
        target_recall,
    )
    return materialize(exact_neighbours(graph, queries, k=k), "neighbours")


def search(
    graph: NeighbourGraph, queries: DataFrame, *, k: int = 10, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return the ``k`` nearest rows found per query: query_id, 1-based rank, vec_id, and the exact distance as score.

    Queries have vec_id and embedding columns, and the row with a query's own id is excluded from its results. Ties go
    to the smaller id, and with fewer than ``k`` other rows all are returned. A row is ignored, as a query or a result,
    if its id or vector is null, or the vector is zero or has a null or non-finite component. Rows are deduplicated,
    shorter vectors are zero-padded, other columns are dropped, and empty input produces an empty result.
    """
    indexed_queries, vectors, shares = _prepare_search(graph, queries)
    width = _max_dimension(graph, indexed_queries)
    beam = max(beam, k + 1)
    # A query whose vector is in the graph also uses its own neighbourhood as entry points.
    entry_nodes_sql = f"transform(sequence(1, {_ENTRY_NODES}), step -> pmod(hash(query_id) + bigint(step), {max(graph.size, 1)}))"
    query_nodes = indexed_queries.join(graph.vectors, "embedding", "left_outer").join(
        graph.circles, "node", "left_outer"
    )
    candidates = query_nodes.selectExpr(
        "query", f"concat({entry_nodes_sql}, nvl(members, array())) AS members"
    )

    active_beams, finished_beams = None, []
    while True:
        with_vectors = candidates.unionByName(
            indexed_queries.select("query", "embedding"), allowMissingColumns=True
        )
        requests = map_whole_groups(
            with_vectors,
            ["query"],
            partial(_build_block_requests, graph.blocks, shares),
            f"block long, query long, nodes array<long>, embedding {dict(indexed_queries.dtypes)['embedding']}",
        )
        scored = map_cogroups(
            requests,
            vectors,
            "block",
            partial(_score_requested_nodes, width, beam),
            _BEAM_SCHEMA,
        )
        seen = scored.withColumn("visited", lit(False))
        if active_beams is not None:
            seen = seen.union(
                active_beams.selectExpr("query", "nodes", "distances", "true")
            )
        merged = map_whole_groups(
            seen,
            ["query"],
            partial(_advance_beams, beam),
            f"{_BEAM_SCHEMA}, frontier array<long>",
        )
        merged = materialize(merged, "beams")
        finished_beams.append(merged.where("size(frontier) = 0"))
        active_beams = merged.where("size(frontier) > 0")
        if active_beams.isEmpty():
            return _rank_results(
                graph, indexed_queries, reduce(DataFrame.union, finished_beams), k
            )
        candidates = (
            active_beams.select("query", explode("frontier").alias("node"))
            .join(graph.circles, "node")
            .drop("node")
        )


def exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, *, k: int = 10
) -> DataFrame:
    """Compute the ground truth for ``search`` by comparing each shard of queries with each block of nodes."""
    indexed_queries, vectors, shares = _prepare_search(graph, queries)
    all_blocks = explode(sequence(lit(0), lit(graph.blocks - 1)))
    salted_block = col("block") * shares + col("query") % shares
    requests = indexed_queries.withColumn("block", all_blocks).withColumn(
        "block", salted_block
    )
    scored = map_cogroups(
        requests,
        vectors,
        "block",
        partial(_score_all_nodes, _max_dimension(graph, indexed_queries), k),
        _BEAM_SCHEMA,
    )
    return _rank_results(graph, indexed_queries, scored, k)


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours present in ``results``, or 1 if ``exact`` is empty."""
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit")).distinct()
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _beam_widths(first: int, nodes: int) -> list[int]:
    """Return beam widths that double from ``first`` until ``width * DEGREE`` reaches the node count."""
    widths = [first]
    while widths[-1] * DEGREE < nodes:
        widths.append(2 * widths[-1])
    return widths


def _prepare_search(
    graph: NeighbourGraph, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the queries with surrogate keys, the node vectors replicated per query shard, and the shard count."""
    valid_queries = queries.where(is_valid_embedding() & lit(graph.size > 0))
    distinct_queries = valid_queries.selectExpr(
        "vec_id AS query_id", "embedding"
    ).distinct()
    indexed_queries, query_count = materialize_with_count(
        distinct_queries.withColumn("query", monotonically_increasing_id()), "queries"
    )
    shares = max(1, math.ceil(query_count / QUERIES_PER_BLOCK))
    first_block = block_of("node", graph.blocks) * shares
    blocks = explode(sequence(first_block, first_block + shares - 1)).alias("block")
    return (
        indexed_queries,
        graph.vectors.select(blocks, "node", col("embedding").alias("vector")),
        shares,
    )


def _max_dimension(graph: NeighbourGraph, queries: DataFrame) -> int:
    return max(graph.width, queries.agg(F.max(size("embedding"))).first()[0] or 0)


def _build_block_requests(
    blocks: int, shares: int, rows: pa.Table, offsets: np.ndarray
) -> Columns:
    """Deduplicate each query's candidate nodes and group them into one request per block."""
    candidates = Ragged.from_lists(rows["members"])
    queries = rows["query"].to_numpy()
    embedding_rows = np.flatnonzero(rows["embedding"].is_valid())
    query_rows, nodes = [], []
    for row, start, end in zip(
        embedding_rows,
        candidates.offsets[offsets[:-1]],
        candidates.offsets[offsets[1:]],
    ):
        sorted_nodes = np.sort(candidates.values[start:end])
        distinct_nodes = sorted_nodes[run_offsets(sorted_nodes)[:-1]]
        nodes.append(distinct_nodes[np.argsort(distinct_nodes % blocks)])
        query_rows.append(np.full(len(distinct_nodes), row))
    query_rows = np.concatenate(query_rows)
    nodes = np.concatenate(nodes)
    requests = Ragged(nodes, run_offsets(query_rows, nodes % blocks))
    row = query_rows[requests.starts]
    block = nodes[requests.starts] % blocks * shares + queries[row] % shares
    return block, queries[row], requests.to_lists(), rows["embedding"].take(row)


def _score_requested_nodes(
    width: int, beam: int, requests: pa.Table, held: pa.Table
) -> Columns:
    requested_nodes = Ragged.from_lists(requests["nodes"])
    rows = requested_nodes.with_values(
        find_node_positions(held["node"], requested_nodes.values)
    )
    return _select_nearest_candidates(
        width, beam, requests, held, [rows[request] for request in range(len(rows))]
    )


def _score_all_nodes(width: int, k: int, requests: pa.Table, held: pa.Table) -> Columns:
    return _select_nearest_candidates(
        width, k + 1, requests, held, [slice(None)] * len(requests)
    )


def _select_nearest_candidates(
    width: int, count: int, requests: pa.Table, held: pa.Table, candidates: list
) -> Columns:
    """Return the ``count`` nearest candidates for each request, including ties at the cutoff distance."""
    nodes = held["node"].to_numpy()
    vectors = as_matrix(held["vector"], width)
    nearest = []
    for query, rows in zip(as_matrix(requests["embedding"], width), candidates):
        deltas = vectors[rows] - query
        distances = np.sqrt(np.einsum("nd,nd->n", deltas, deltas))
        within_cutoff = distances <= np.sort(distances)[:count][-1]
        nearest.append((nodes[rows][within_cutoff], distances[within_cutoff]))
    lengths = np.array([len(node_ids) for node_ids, _ in nearest])
    list_columns = (
        Ragged.from_lengths(np.concatenate(column), lengths).to_lists()
        for column in zip(*nearest)
    )
    return requests["query"], *list_columns


def _advance_beams(beam: int, rows: pa.Table, offsets: np.ndarray) -> Columns:
    """Return the updated beams and their frontiers. A query stops once the nearest tenth of its beam is visited."""
    candidates = Ragged.from_lists(rows["nodes"])
    distances = Ragged.from_lists(rows["distances"]).values
    queries = rows["query"].to_numpy()[candidates.owners()]
    unvisited = ~rows["visited"].to_numpy()[candidates.owners()]
    sort_order = np.lexsort([unvisited, candidates.values, queries])
    distinct_idx = sort_order[
        run_offsets(queries[sort_order], candidates.values[sort_order])[:-1]
    ]
    top_idx = distinct_idx[
        top_k_per_key(queries[distinct_idx], distances[distinct_idx], beam)
    ]
    beams = Ragged(candidates.values[top_idx], run_offsets(queries[top_idx]))
    needs_expansion = unvisited[top_idx] & (concat_ranges(beams.lengths) <= beam // 10)
    frontier = beams.where(
        unvisited[top_idx] & beams.with_values(needs_expansion).sums()[beams.owners()]
    )
    return (
        *collect_lists_by_key(queries[top_idx], beams.values, distances[top_idx]),
        frontier.to_lists(),
    )


def _rank_results(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Expand nodes to their source rows and rank them. Uses ``k + 1`` nodes to allow for dropping the self-match."""
    cutoff = array_max(F.slice(sort_array("distances"), 1, k + 1)).alias("farthest")
    candidates = beams.select("*", cutoff).select(
        "query", "farthest", inline(arrays_zip("nodes", "distances"))
    )
    candidates = candidates.where("distances <= farthest").selectExpr(
        "query", "nodes AS node", "distances AS score"
    )
    rows = candidates.join(graph.vectors.select("node", "vec_ids"), "node").join(
        queries.select("query", "query_id"), "query"
    )
    neighbours = rows.withColumn("vec_id", explode("vec_ids")).where(
        "vec_id != query_id"
    )
    nearest = top_n_per_group(neighbours, ["query"], ["score", "vec_id"], k)
    return nearest.selectExpr("query_id", "place AS rank", "vec_id", "score")
