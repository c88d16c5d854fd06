"""Building a nearest-neighbour graph by NN-descent (Dong, Charikar and Li, 2011).

Every node starts with random neighbours. Each round joins the graph with its reverse to build each node's
*neighbourhood*: its outgoing and incoming neighbours. A local join compares the members of each neighbourhood with one
another to generate candidates, and every node then keeps the nearest neighbours found so far.

Nodes are partitioned into blocks of bounded size. A task shuffles its data for one block as a single row of packed
arrays, called a *message* or *parcel*. A vector is sent to a block once, however many neighbourhoods there need it.
Vectors are quantized to one byte per component for the shuffle, unless their neighbours are too close to be told apart
at that precision.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    xxhash64,
)

from rationlens.llm.ragged import Ragged, concat_ranges, run_offsets, splitmix64
from rationlens.llm.tasks import (
    Columns,
    iter_bounded_slices,
    map_cogroups,
    map_partitions,
)
from rationlens.llm.vectors import as_matrix, is_valid_embedding
from rationlens.operators.partitioning import compute_partition_count
from rationlens.operators.ranking import top_n_per_group, with_row_number
from rationlens.sources.scratch import RollingTable, materialize

log = logging.getLogger(__name__)

DEGREE = 24
MAX_ROUNDS = 20
COMPONENTS_PER_BLOCK = 2**19
# The descent stops early once a round changes less than this fraction of the edges.
CONVERGENCE_THRESHOLD = 0.15

# Candidates per member of a neighbourhood. A few suffice, as a node is in many neighbourhoods over several rounds.
_CANDIDATE_LIMIT = 3
_COMPONENTS_PER_STEP = 2**17
# Maximum quantization error, as a fraction of the distance from a vector to its farthest neighbour.
_QUANTIZATION_TOLERANCE = 0.05

_GRAPH_SCHEMA = (
    "node long, neighbours array<long>, distances array<float>, fresh array<boolean>"
)
_NEIGHBOURHOOD_SCHEMA = "node long, members array<long>, fresh array<boolean>, radius float, needed_in array<long>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph over deduplicated embeddings.

    ``vectors`` holds node, embedding and the smallest vec_ids sharing that embedding. ``circles`` holds the
    neighbourhoods, as node and members.
    """

    vectors: DataFrame
    circles: DataFrame
    size: int
    width: int
    blocks: int
    copies_kept: int


class _MessageCodec:
    """Codec for one message type, defined by the name and dtype of each of its arrays."""

    def __init__(self, **dtypes: np.typing.DTypeLike):
        self.dtypes = dtypes
        self.schema = ", ".join(["block long", *(f"{name} binary" for name in dtypes)])

    def pack(
        self, block_ids: np.ndarray, *arrays: np.ndarray, rows: np.ndarray | None = None
    ) -> Columns:
        """Pack the arrays' rows into one message per destination block. ``rows`` may contain duplicate indices."""
        order = np.argsort(block_ids, kind="stable")
        offsets, rows = run_offsets(block_ids[order]), (
            order if rows is None else rows[order]
        )
        typed = (
            array.astype(dtype, copy=False)[rows]
            for array, dtype in zip(arrays, self.dtypes.values())
        )
        packed = (
            Ragged(array.ravel(), offsets * math.prod(array.shape[1:])).to_bytes()
            for array in typed
        )
        return block_ids[order[offsets[:-1]]], *packed

    def unpack(self, parcels: pa.Table) -> list[np.ndarray]:
        return [
            Ragged.from_bytes(parcels[name], dtype).values
            for name, dtype in self.dtypes.items()
        ]


_REVERSE_EDGE_CODEC = _MessageCodec(targets=np.int64, sources=np.int64, fresh=np.uint8)
_CANDIDATE_CODEC = _MessageCodec(
    receivers=np.int64, newcomers=np.int64, distances=np.float32
)


class VectorMessageCodec:
    """Codec for nodes, radii and vectors. A vector is quantized to multiples of a step, or exact if the step is 0."""

    def __init__(self, width: int, precision: type[np.floating]):
        self.width, self.precision = width, precision
        self.layout = _MessageCodec(
            nodes=np.int64,
            radii=np.float32,
            steps=precision,
            multiples=np.int8,
            exact=precision,
        )

    def pack(
        self,
        nodes: np.ndarray,
        radii: np.ndarray,
        vectors: np.ndarray,
        target_blocks: Ragged,
    ) -> Iterator[Columns]:
        steps = (
            (np.abs(vectors).max(axis=1) / 127)
            .clip(np.finfo(self.precision).tiny)
            .astype(self.precision)
        )
        can_quantize = self._slack(steps) < _QUANTIZATION_TOLERANCE * radii
        empty = vectors[:, :0]
        quantized = (steps, np.rint(vectors / steps[:, None]), empty)
        exact = (0 * steps, empty, vectors)
        for mask, payload in ((can_quantize, quantized), (~can_quantize, exact)):
            destinations = target_blocks.where(mask[target_blocks.owners()])
            if len(destinations.values):
                yield self.layout.pack(
                    destinations.values,
                    nodes,
                    radii,
                    *payload,
                    rows=destinations.owners(),
                )

    def unpack(self, parcels: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the nodes, radii, decoded vectors, and an upper bound on each vector's quantization error."""
        nodes, radii, steps, quantized, exact = self.layout.unpack(parcels)
        vectors = np.empty((len(nodes), self.width), self.precision)
        vectors[steps > 0] = quantized.reshape(-1, self.width) * steps[steps > 0, None]
        vectors[steps == 0] = exact.reshape(-1, self.width)
        return nodes, radii, vectors, self._slack(steps)

    def _slack(self, steps: np.ndarray) -> np.ndarray:
        return steps.astype(np.float64) * (math.sqrt(self.width) / 2)


def build_graph(
    embeddings: DataFrame,
    *,
    degree: int = DEGREE,
    max_rounds: int = MAX_ROUNDS,
    copies_kept: int = 11,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> NeighbourGraph:
    """Index every valid vector. Duplicates share one node so that they cannot fill each other's neighbour lists.

    Each node stores its ``copies_kept`` smallest ids, which is enough for any search for fewer neighbours than that.
    """
    valid = (
        embeddings.where(is_valid_embedding()).select("vec_id", "embedding").distinct()
    )
    smallest_ids = top_n_per_group(valid, ["embedding"], ["vec_id"], copies_kept)
    deduplicated = materialize(
        smallest_ids.groupBy("embedding").agg(collect_list("vec_id").alias("vec_ids")),
        "different",
    )
    numbered = with_row_number(deduplicated, [xxhash64("embedding"), "embedding"])
    vectors = numbered.selectExpr("place - 1 AS node", "embedding", "vec_ids")
    num_nodes, width = vectors.agg(
        count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()
    num_blocks = compute_partition_count(
        embeddings.sparkSession,
        num_nodes * width,
        components_per_block // 8,
        components_per_block,
    )

    graph = _init_random_graph(vectors, num_nodes, degree)
    graph_table = RollingTable("neighbour_lists")
    neighbourhood_table = RollingTable("circles")
    for round_number in range(1, max_rounds + 1):
        neighbourhoods = neighbourhood_table.replace(
            _build_neighbourhoods(graph, num_blocks, degree, round_number)
        )
        graph = graph_table.replace(
            _run_descent_round(
                graph, neighbourhoods, vectors, width, num_blocks, degree
            )
        )
        num_changed, num_edges = graph.agg(
            F.sum(F.size(array_remove("fresh", False))), F.sum(F.size("fresh"))
        ).first()
        log.info(
            "Round %d of the descent changed %s of %s edges.",
            round_number,
            num_changed,
            num_edges,
        )
        if not num_edges or num_changed < CONVERGENCE_THRESHOLD * num_edges:
            break
    neighbourhoods = neighbourhood_table.replace(
        _build_neighbourhoods(graph, num_blocks, degree, 0).select("node", "members")
    )
    return NeighbourGraph(
        vectors, neighbourhoods, num_nodes, width, num_blocks, copies_kept
    )


def block_of(node_col: str, num_blocks: int) -> Column:
    return (col(node_col) % num_blocks).alias("block")


def top_k_per_key(keys: np.ndarray, sort_values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest ``sort_values`` for each key, ordered by key and then by value."""
    order = np.lexsort([sort_values, keys])
    return order[concat_ranges(np.diff(run_offsets(keys[order]))) < k]


def collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> list:
    """Return the distinct keys and each column's values as one list per key. Equal keys must be contiguous."""
    offsets = run_offsets(keys)
    return [
        keys[offsets[:-1]],
        *(Ragged(column, offsets).to_lists() for column in columns),
    ]


def find_node_positions(nodes: pa.Array, lookup_nodes: np.ndarray) -> np.ndarray:
    """Return the index in ``nodes`` of each of ``lookup_nodes``, or -1 if it is missing."""
    return pc.index_in(lookup_nodes, nodes).fill_null(-1).to_numpy()


def _init_random_graph(vectors: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    random_nodes_sql = f"transform(sequence(1, {degree}), draw -> (node + 1 + pmod(xxhash64(node, draw), {max(num_nodes - 1, 1)})))"
    adjacency = vectors.selectExpr(
        "node",
        f"array_distinct(transform({random_nodes_sql}, other -> other % {num_nodes})) AS neighbours",
    )
    return adjacency.selectExpr(
        "*",
        "array_repeat(float('inf'), size(neighbours)) AS distances",
        "array_repeat(true, size(neighbours)) AS fresh",
    )


def _run_descent_round(
    graph: DataFrame,
    neighbourhoods: DataFrame,
    vectors: DataFrame,
    width: int,
    num_blocks: int,
    degree: int,
) -> DataFrame:
    codec = VectorMessageCodec(
        width,
        (
            np.float32
            if dict(vectors.dtypes)["embedding"] == "array<float>"
            else np.float64
        ),
    )

    def pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_bounded_slices(
                batch, batch["embedding"], _COMPONENTS_PER_STEP
            ):
                arrays = (
                    chunk["node"].to_numpy(),
                    chunk["radius"].to_numpy(),
                    as_matrix(chunk["embedding"], width),
                )
                yield from codec.pack(*arrays, Ragged.from_lists(chunk["needed_in"]))

    routed_vectors = neighbourhoods.select("node", "radius", "needed_in").join(
        vectors.select("node", "embedding"), "node"
    )
    candidates = map_cogroups(
        neighbourhoods.select(block_of("node", num_blocks), "members", "fresh"),
        map_partitions(routed_vectors, pack_vectors, codec.layout.schema),
        "block",
        lambda block_neighbourhoods, parcels: _generate_candidates(
            block_neighbourhoods, codec.unpack(parcels), num_blocks, degree
        ),
        _CANDIDATE_CODEC.schema,
    )
    current_graph = graph.withColumn("block", block_of("node", num_blocks))
    return map_cogroups(
        current_graph,
        candidates,
        "block",
        partial(_merge_nearest_neighbours, degree),
        _GRAPH_SCHEMA,
    )


def _build_neighbourhoods(
    graph: DataFrame, num_blocks: int, degree: int, seed: int
) -> DataFrame:
    """Build each node's neighbourhood: the node itself, its neighbours and at most ``degree`` reverse neighbours.

    ``fresh`` flags the members added in the last round, ``radius`` is the distance that a candidate must be below, and
    ``needed_in`` lists the blocks whose neighbourhoods may contain the node. Reverse edges are sampled in every task
    before the shuffle to limit skew from hub nodes.
    """

    def sample_reverse_edges(
        targets: np.ndarray, sources: np.ndarray, is_new: np.ndarray
    ) -> list[np.ndarray]:
        sample_idx = top_k_per_key(
            targets,
            splitmix64(splitmix64(sources + seed) ^ targets.view(np.uint64)),
            degree,
        )
        return [
            targets[sample_idx],
            sources[sample_idx],
            is_new[sample_idx].astype(bool),
        ]

    def pack_reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for sources, targets, _, is_new in map(_flatten_edges, batches):
            sampled = sample_reverse_edges(targets, sources, is_new)
            yield _REVERSE_EDGE_CODEC.pack(sampled[0] % num_blocks, *sampled)

    def merge_edges(lists: pa.Table, parcels: pa.Table) -> Columns:
        sources, targets, distances, is_new = _flatten_edges(lists.sort_by("node"))
        offsets = run_offsets(sources)
        incoming = _REVERSE_EDGE_CODEC.unpack(parcels)
        nodes = sources[offsets[:-1]]
        radii = np.where(np.diff(offsets) < degree, np.inf, distances[offsets[1:] - 1])

        outgoing = [
            np.append(nodes, sources),
            np.append(nodes, targets),
            np.append(np.zeros(len(nodes), bool), is_new),
        ]
        node_block_keys = np.sort(
            np.append(outgoing[0], incoming[0]) * num_blocks
            + np.append(outgoing[1], incoming[1]) % num_blocks
        )
        _, target_blocks = collect_lists_by_key(
            *np.divmod(node_block_keys[run_offsets(node_block_keys)[:-1]], num_blocks)
        )
        centres, members, is_new = (
            np.append(*pair) for pair in zip(outgoing, sample_reverse_edges(*incoming))
        )
        centre_first_order = np.lexsort(
            [is_new, np.where(members == centres, -1, members), centres]
        )
        unique_idx = centre_first_order[
            run_offsets(centres[centre_first_order], members[centre_first_order])[:-1]
        ]
        return (
            *collect_lists_by_key(
                centres[unique_idx], members[unique_idx], is_new[unique_idx]
            ),
            radii,
            target_blocks,
        )

    reverse_edges = map_partitions(
        graph, pack_reverse_edges, _REVERSE_EDGE_CODEC.schema
    )
    return map_cogroups(
        graph.withColumn("block", block_of("node", num_blocks)),
        reverse_edges,
        "block",
        merge_edges,
        _NEIGHBOURHOOD_SCHEMA,
    )


def _flatten_edges(lists: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Flatten adjacency lists into the source, target, distance and ``fresh`` flag of every edge."""
    targets, distances, is_new = (
        Ragged.from_lists(lists[name]) for name in ("neighbours", "distances", "fresh")
    )
    return (
        lists["node"].to_numpy()[targets.owners()],
        targets.values,
        distances.values,
        is_new.values,
    )


def _generate_candidates(
    neighbourhoods: pa.Table,
    vector_data: tuple[np.ndarray, ...],
    num_blocks: int,
    degree: int,
) -> Columns:
    """Find pairs in one block's neighbourhoods that include a new member and lie within the receiver's radius."""
    (nodes, radii, vectors, error_bounds), members = vector_data, Ragged.from_lists(
        neighbourhoods["members"]
    )
    is_member = np.arange(members.lengths.max()) < members.lengths[:, None]
    rows = np.full(is_member.shape, -1)
    is_new = np.zeros(is_member.shape, bool)
    rows[is_member] = find_node_positions(pa.array(nodes), members.values)
    is_new[is_member] = Ragged.from_lists(neighbourhoods["fresh"]).values

    chunk_size = max(1, _COMPONENTS_PER_STEP // (rows.shape[1] * vectors.shape[1]))
    chunks = (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    )
    chunk_results = [
        _local_join(vectors, radii, error_bounds, rows[chunk], is_new[chunk])
        for chunk in chunks
    ]
    receivers, candidates, distances = map(np.concatenate, zip(*chunk_results))
    _, unique_idx = np.unique(receivers * len(nodes) + candidates, return_index=True)
    nearest_idx = unique_idx[
        top_k_per_key(receivers[unique_idx], distances[unique_idx], degree)
    ]
    receivers = nodes[receivers[nearest_idx]]
    candidates = nodes[candidates[nearest_idx]]
    return _CANDIDATE_CODEC.pack(
        receivers % num_blocks, receivers, candidates, distances[nearest_idx]
    )


def _local_join(
    vectors: np.ndarray,
    radii: np.ndarray,
    error_bounds: np.ndarray,
    rows: np.ndarray,
    is_new: np.ndarray,
) -> Columns:
    # Subtract the centre node to avoid catastrophic cancellation in a tight neighbourhood far from the origin.
    centred = np.subtract(vectors[rows], vectors[rows[:, :1]], dtype=np.float64)
    sq_norms = np.einsum("cmd,cmd->cm", centred, centred)
    partial_sq_distances = centred @ (-2 * centred).transpose(0, 2, 1)
    partial_sq_distances += np.where(rows < 0, np.inf, sq_norms)[:, None, :]
    partial_sq_distances[
        ~(is_new[:, :, None] | is_new[:, None, :]) | np.eye(rows.shape[1], dtype=bool)
    ] = np.inf
    results = []
    for _ in range(_CANDIDATE_LIMIT):
        nearest_idx = partial_sq_distances.argmin(axis=2)[:, :, None]
        candidates = np.take_along_axis(rows, nearest_idx[:, :, 0], axis=1)
        # Distances are imprecise for quantized vectors and for pairs far from the centre. Overestimate them so that a
        # more precise measurement takes precedence.
        sq_distances = np.take_along_axis(partial_sq_distances, nearest_idx, axis=2)[
            :, :, 0
        ] + sq_norms * (1 + 1e-13)
        distances = (
            np.sqrt(sq_distances.clip(0))
            + error_bounds[rows]
            + error_bounds[candidates]
        )
        distances = distances.clip(max=np.finfo(np.float32).max).astype(np.float32)
        is_valid = (distances < radii[rows]) & (rows >= 0) & np.isfinite(sq_distances)
        results.append((rows[is_valid], candidates[is_valid], distances[is_valid]))
        np.put_along_axis(partial_sq_distances, nearest_idx, np.inf, axis=2)
    return [np.concatenate(column) for column in zip(*results)]


def _merge_nearest_neighbours(
    degree: int, lists: pa.Table, parcels: pa.Table
) -> Columns:
    *current_edges, _ = _flatten_edges(lists)
    nodes, neighbours, distances = (
        np.append(*pair)
        for pair in zip(current_edges, _CANDIDATE_CODEC.unpack(parcels))
    )
    is_new = np.arange(len(nodes)) >= len(current_edges[0])
    edge_order = np.lexsort([is_new, neighbours, nodes])
    edge_starts = run_offsets(nodes[edge_order], neighbours[edge_order])[:-1]
    unique_idx = edge_order[edge_starts]
    distances = np.minimum.reduceat(distances[edge_order], edge_starts)
    nearest_idx = top_k_per_key(nodes[unique_idx], distances, degree)
    return collect_lists_by_key(
        nodes[unique_idx[nearest_idx]],
        neighbours[unique_idx[nearest_idx]],
        distances[nearest_idx],
        is_new[unique_idx[nearest_idx]],
    )
