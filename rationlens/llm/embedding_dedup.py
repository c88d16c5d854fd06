"""Near-duplicate embedding detection using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points, or pivots. Similar vectors rank the pivots in
nearly the same order. Each vector is added to the inverted lists of its first few pivots. Two vectors on the same list
are candidates if their signatures share enough pivots, and candidates are verified by exact cosine similarity. Similar
vectors share fewer pivots where pivots are dense, so the numbers of lists and shared pivots are tuned on measured recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    nanvl,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from rationlens.llm.components import connected_components
from rationlens.llm.linking import (
    MEMBERS_PER_BLOCK,
    find_large_groups,
    find_links_in_groups,
)
from rationlens.llm.ragged import Ragged, concat_ranges
from rationlens.llm.sampling import sample_rows
from rationlens.llm.tasks import Columns, map_partitions, with_arrow_columns
from rationlens.llm.vectors import as_matrix, is_valid_embedding, normalize_rows
from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# More pivots make signatures more expensive but inverted lists shorter. The costs balance near sqrt(number of vectors).
PIVOTS_PER_ROOT = 6
# Limit on total vector components across all pivots, since the sample is collected to the driver and broadcast.
MAX_PIVOT_COMPONENTS = 2**23

_SCORES_PER_STEP = 2**21


@dataclass(frozen=True)
class PivotIndex:
    pivots: np.ndarray
    threshold: float
    described_by: int
    least_shared: int
    lists_per_vector: int

    @property
    def core_cosine(self) -> float:
        """Cosine of half the threshold angle, plus a rounding margin. Two vectors this close to a third are linked."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-9

    def widenings(self) -> list["PivotIndex"]:
        """Return this index and relaxed variants that alternately halve the shared pivots and double the lists."""
        indexes = [self]
        while (
            last := indexes[-1]
        ).least_shared > 1 or last.lists_per_vector < self.described_by:
            relaxed = replace(last, least_shared=last.least_shared // 2)
            indexes += [
                relaxed,
                replace(
                    relaxed,
                    lists_per_vector=min(2 * last.lists_per_vector, self.described_by),
                ),
            ]
        return indexes

    def describe(self, vectors: pa.Array) -> Columns:
        """Return each vector's nearest pivots in order, and how many have a similarity of at least ``core_cosine``."""
        nearest, core_counts = self.nearest_pivots(
            normalize_rows(as_matrix(vectors, self.pivots.shape[1]))
        )
        return (
            Ragged.from_lengths(
                nearest.ravel(), np.full(len(nearest), self.described_by)
            ).to_lists(),
            core_counts,
        )

    def nearest_pivots(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chunk_size = _SCORES_PER_STEP // len(self.pivots) + 1
        nearest, core_counts = [], []
        for start in range(0, len(unit_vectors), chunk_size):
            neg_cosines = -unit_vectors[start : start + chunk_size] @ self.pivots.T
            top_pivots = np.argpartition(neg_cosines, self.described_by - 1)[
                :, : self.described_by
            ]
            neg_cosines = np.take_along_axis(neg_cosines, top_pivots, axis=1)
            nearest.append(
                np.take_along_axis(
                    top_pivots, np.lexsort([top_pivots, neg_cosines]), axis=1
                )
            )
            core_counts.append(
                np.count_nonzero(-neg_cosines >= self.core_cosine, axis=1)
            )
        return np.concatenate(nearest), np.concatenate(core_counts)

    def retrieve(self, left: Ragged, right: Ragged) -> np.ndarray:
        """Return the link matrix for two blocks of an inverted list. Each entry is a signature, then its vector."""
        (left_pivots, left_vectors), (right_pivots, right_vectors) = self._unpack(
            left
        ), self._unpack(right)
        inverted_index = np.zeros((len(self.pivots), len(right)), np.uint8)
        inverted_index[right_pivots, np.arange(len(right))[:, None]] = 1
        candidates = (
            sum(inverted_index[pivot] for pivot in left_pivots.T) >= self.least_shared
        )
        if left is right:
            np.fill_diagonal(candidates, False)
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        candidates[np.ix_(rows, columns)] &= self.verify(
            left_vectors.take(rows), right_vectors.take(columns)
        )
        return candidates

    def verify(self, left: Ragged, right: Ragged) -> np.ndarray:
        dim = self.pivots.shape[1]
        return (
            normalize_rows(as_matrix(left, dim))
            @ normalize_rows(as_matrix(right, dim)).T
            >= self.threshold
        )

    def _unpack(self, entries: Ragged) -> tuple[np.ndarray, Ragged]:
        is_pivot = concat_ranges(entries.lengths) < self.described_by
        return entries.values[is_pivot].astype(int).reshape(
            len(entries), -1
        ), entries.where(~is_pivot)


@dataclass(frozen=True)
class _RecallProbes:
    """Sampled vectors and their signatures, used to measure the recall of several ``indexes`` with the same pivots."""

    indexes: list[PivotIndex]
    nodes: np.ndarray
    labels: np.ndarray
    units: np.ndarray
    descriptions: np.ndarray

    def retrieved(self, probe: int, signatures: np.ndarray) -> list[int]:
        """Count how many of the neighbour ``signatures`` each index retrieves as candidates for the probe."""
        length = self.indexes[0].described_by
        pivot_ranks = np.full(len(self.indexes[0].pivots), length, np.int32)
        pivot_ranks[self.descriptions[probe]] = np.arange(length)
        ranks = pivot_ranks[signatures]
        overlap = (ranks < length).sum(axis=1)
        match_rank = np.maximum(ranks, np.arange(length)).min(axis=1)
        return [
            (
                (match_rank < index.lists_per_vector) & (overlap >= index.least_shared)
            ).sum()
            for index in self.indexes
        ]

    def count_links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield per-block counts of each probe's true links and of those that each index retrieves."""
        index = self.indexes[0]
        num_indexes = len(self.indexes)
        block_size = _SCORES_PER_STEP // len(self.units) + 1
        for block in (
            batch.slice(start, block_size)
            for batch in batches
            for start in range(0, len(batch), block_size)
        ):
            unit_vectors = normalize_rows(as_matrix(block["item"], self.units.shape[1]))
            linked = self.units @ unit_vectors.T >= index.threshold
            linked &= self.labels[:, None] == block["label"].to_numpy()
            linked &= self.nodes[:, None] != block["node"].to_numpy()
            probes, neighbours = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(
                linked.any(axis=0)
            )
            if len(probes):
                signatures, _ = index.nearest_pivots(unit_vectors[neighbours])
                hits = np.ravel(
                    [
                        self.retrieved(probe, signatures[linked[probe, neighbours]])
                        for probe in probes
                    ]
                )
                links = linked[probes].sum(axis=1)
                yield np.tile(np.arange(num_indexes), len(probes)), probes.repeat(
                    num_indexes
                ), links.repeat(num_indexes), hits

    def recall_at_threshold(self) -> np.ndarray:
        """Return each index's recall on synthetic neighbours made by rotating the probes by the threshold angle."""
        index = self.indexes[0]
        orthogonal = np.random.default_rng(0).normal(size=self.units.shape)
        orthogonal -= self.units * (orthogonal * self.units).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
        rotated = (
            index.threshold * self.units
            + math.sqrt(max(0, 1 - index.threshold**2)) * orthogonal
        )
        signatures, _ = index.nearest_pivots(rotated)
        return np.mean(
            [
                self.retrieved(probe, signatures[[probe]])
                for probe in range(len(rotated))
            ],
            axis=0,
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    lists_per_vector: int = 8,
    described_by: int = 32,
    least_shared: int = 10,
    target_recall: float = 0.99,
    recall_probes: int = 2000,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest vec_id in the connected component, and ``kept`` marks the rows with that ID.

    Candidates with the same ``label`` are linked if their cosine similarity, in double precision, is at least
    ``threshold``. Identical vectors are deduplicated before indexing. Links are then counted exactly within each
    component that the index finds.

    Recall is measured against brute force over all rows, for a sample of at most ``recall_probes`` vectors. Starting
    from ``lists_per_vector`` and ``least_shared``, the index is widened until it reaches the target recall. If no
    setting does, the search falls back to comparing all pairs within each label.

    A row has no links if its ID, label or vector is null, or the vector is zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate rows count as ordinary copies and are preserved in the output. Other
    columns are dropped, and empty input produces empty output.
    """
    is_valid = is_valid_embedding() & col("label").isNotNull()
    rows = embeddings.select(
        "vec_id", "label", when(is_valid, col("embedding")).alias("item")
    )
    rows = rows.withColumn(
        "digest", struct(*(xxhash64(lit(salt), "label", "item") for salt in range(2)))
    )
    by_digest = rows.where("item IS NOT NULL").groupBy("digest", "label")
    nodes = by_digest.agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("weight"),
        first("item").alias("item"),
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    index = _fit_index(nodes, threshold, described_by, least_shared, lists_per_vector)
    index = _widen_index(index, nodes, target_recall, recall_probes)
    index_bc = embeddings.sparkSession.sparkContext.broadcast(index)
    indexed = with_arrow_columns(
        nodes,
        "item",
        lambda item: index_bc.value.describe(item),
        "pivots array<int>, cores int",
    )
    matches = find_links_in_groups(
        _build_inverted_lists(
            materialize(indexed, "described"), index.lists_per_vector
        ),
        lambda left, right: index_bc.value.retrieve(left, right),
        members_per_block,
    )
    components = connected_components(
        matches.where("node != root").selectExpr("node AS a", "root AS b").distinct()
    )
    members = materialize(
        nodes.join(components.withColumnRenamed("component", "group"), "node"),
        "linked_vectors",
    )
    links = find_links_in_groups(
        _mark_core_members(members, index.core_cosine, members_per_block),
        lambda left, right: index_bc.value.verify(left, right),
        members_per_block,
    )
    return _build_vector_results(rows.select("vec_id", "digest"), nodes, members, links)


def _fit_index(
    nodes: DataFrame,
    threshold: float,
    described_by: int,
    least_shared: int,
    num_lists: int,
) -> PivotIndex:
    count, dim = nodes.agg(F.count("*"), coalesce(F.max(size("item")), lit(1))).first()
    sample_size = max(
        1,
        min(math.ceil(PIVOTS_PER_ROOT * math.sqrt(count)), MAX_PIVOT_COMPONENTS // dim),
    )
    sample = sample_rows(
        nodes.select("item"), xxhash64("item"), count, sample_size
    ).toArrow()
    pivots = _deduplicate_pivots(
        normalize_rows(as_matrix(sample["item"], dim)), threshold
    )
    length = min(described_by, len(pivots))
    return PivotIndex(
        pivots,
        threshold,
        length,
        least_shared * length // described_by,
        max(1, min(num_lists, length)),
    )


def _widen_index(
    index: PivotIndex, nodes: DataFrame, target_recall: float, max_probes: int
) -> PivotIndex:
    """Return the first variant to reach the target recall, or a single-pivot index comparing all pairs per label."""
    rows = nodes.select("node", xxhash64("label").alias("label"), "item")
    dim = index.pivots.shape[1]
    sample_size = max(1, min(max_probes, MAX_PIVOT_COMPONENTS // dim))
    # Salt the hash to sample independently of the pivots, whose links are easier to find and would inflate recall.
    sample = sample_rows(
        rows, xxhash64(lit("probe"), "label", "item"), nodes.count(), sample_size
    ).toArrow()
    if not len(sample):
        return index
    unit_vectors = normalize_rows(as_matrix(sample["item"], dim))
    indexes = index.widenings()
    signatures, _ = index.nearest_pivots(unit_vectors)
    probes = _RecallProbes(
        indexes,
        sample["node"].to_numpy(),
        sample["label"].to_numpy(),
        unit_vectors,
        signatures,
    )
    for variant, recall in zip(indexes, _estimate_recalls(probes, rows)):
        log.info(
            "Recall with %d lists and %d shared pivots: %.3f.",
            variant.lists_per_vector,
            variant.least_shared,
            recall,
        )
        if recall >= target_recall:
            return variant
    log.warning(
        "No index reaches the recall of %.3f, so all pairs of a label are compared.",
        target_recall,
    )
    return PivotIndex(
        index.pivots[:1],
        index.threshold,
        described_by=1,
        least_shared=0,
        lists_per_vector=1,
    )


def _estimate_recalls(probes: _RecallProbes, rows: DataFrame) -> np.ndarray:
    """Return the minimum of micro-averaged, macro-averaged and at-threshold recall for each index.

    Macro-averaging over probes prevents large clusters from masking missed pairs. At-threshold recall covers datasets
    where links are too rare to appear in the sample.
    """
    probes_bc = rows.sparkSession.sparkContext.broadcast(probes)
    schema = "tried int, probe int, links long, found long"
    counts = map_partitions(
        rows, lambda batches: probes_bc.value.count_links(batches), schema
    )
    per_probe = counts.groupBy("tried", "probe").agg(
        F.sum("links").alias("links"), F.sum("found").alias("found")
    )
    per_index = per_probe.groupBy("tried").agg(
        expr("least(sum(found) / sum(links), avg(found / links))")
    )
    recalls = probes.recall_at_threshold()
    for index_id, recall in per_index.collect():
        recalls[index_id] = min(recalls[index_id], recall)
    return recalls


def _deduplicate_pivots(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicate pivots, since similar vectors close to them would rank them in very different orders."""
    is_duplicate = np.zeros(len(unit_vectors), bool)
    chunk_size = _SCORES_PER_STEP // (len(unit_vectors) + 1) + 1
    for start in range(0, len(unit_vectors), chunk_size):
        is_close = (
            unit_vectors[start : start + chunk_size]
            @ unit_vectors[: start + chunk_size].T
            >= threshold
        )
        is_duplicate[start : start + chunk_size] = np.tril(is_close, start - 1).any(
            axis=1
        )
    return unit_vectors[~is_duplicate]


def _build_inverted_lists(indexed: DataFrame, lists_per_vector: int) -> DataFrame:
    """Return the inverted list entries, with one list per (label, pivot) pair."""
    entry = concat(col("pivots").cast(indexed.schema["item"].dataType), "item")
    postings = indexed.select(
        "*", posexplode(F.slice("pivots", 1, lists_per_vector)).alias("rank", "pivot")
    )
    return postings.select(
        xxhash64("label", "pivot").alias("group"),
        "node",
        "weight",
        (col("rank") < col("cores")).alias("core"),
        entry.alias("item"),
    )


def _mark_core_members(
    members: DataFrame, core_cosine: float, members_per_block: int
) -> DataFrame:
    """Flag members of large components that are close enough to the centroid to guarantee pairwise links."""
    large_groups = join_lookup(
        members, find_large_groups(members, members_per_block), ["group"]
    )
    sums = (
        large_groups.select("group", posexplode("item"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy("group").agg(
        array_sort(collect_list(struct("pos", "total")))["total"].alias("centre")
    )

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> nvl(double(x) * y, 0)), 0D, (sum, x) -> sum + x)"

    cosine = expr(
        f"try_divide({dot('item', 'centre')}, sqrt({dot('item', 'item')} * {dot('centre', 'centre')}))"
    )
    is_close = when(col("centre").isNotNull(), nanvl(cosine, lit(0.0)) >= core_cosine)
    with_centroids = join_lookup(
        members, materialize(centroids, "centres"), ["group"], "left"
    )
    return with_centroids.select(
        "group", "node", "weight", "item", coalesce(is_close, lit(False)).alias("core")
    )


def _build_vector_results(
    rows: DataFrame, nodes: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    representatives = members.groupBy("group").agg(F.min("vec_id").alias("leader"))
    link_counts = join_lookup(
        members.select("node", "group"), representatives, ["group"]
    ).join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
    node_results = nodes.join(link_counts, "node", "left").selectExpr(
        "digest",
        "nvl(links, 0) + weight - 1 AS n_links",
        "nvl(leader, vec_id) AS leader",
    )
    row_results = join_lookup(
        rows,
        materialize(node_results.where("n_links > 0"), "components"),
        ["digest"],
        "left",
    )
    return row_results.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "coalesce(leader = vec_id, true) AS kept",
    )
