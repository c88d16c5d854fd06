"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket is split by sampling one or two sketch positions and hashing each
set by its tokens at those positions, so similar sets tend to share child buckets. Small buckets are compared by brute
force. In larger ones, sets similar to a pivot are merged into its component. A bucket with a single component is not
split further, which terminates the recursion for near-duplicates. Runs are repeated to reach the target recall.

Only enough edges are kept to connect the candidates, so the output is linear in the input.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, struct, xxhash64

from rationlens.llm.components import find_local_roots
from rationlens.llm.ragged import Ragged, concat_ranges, run_offsets, splitmix64
from rationlens.llm.shingles import SKETCH_SIZE, SKETCH_TOKEN_DTYPE
from rationlens.llm.tasks import (
    Columns,
    map_partitions,
    map_whole_groups,
    with_arrow_columns,
)
from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import materialize, materialize_with_count

BRUTE_FORCE_SETS = 32
# Buckets with up to this many sets are processed in a single task. Larger ones are split by another shuffle.
SETS_PER_TASK = 20_000

# Expected number of child buckets containing a pair at the threshold. Above 1, its paths can survive to any depth.
_BRANCHING_FACTOR = 1.2
# Recursion depth assumed when estimating recall. Most pairs are found after one or two splits.
_PLANNED_DEPTH = 10
_MAX_RUNS = 200

_MEMBER_SCHEMA = "path long, label long, sketch binary"


@dataclass(frozen=True)
class ChosenPath:
    """Candidate generator. Each bucket member's ``label`` is its own node ID or, once merged, a connected node's."""

    threshold: float
    recall: float
    sets_per_task: int = SETS_PER_TASK

    @property
    def fanout(self) -> float:
        return _BRANCHING_FACTOR / self.threshold

    @property
    def least_shared_tokens(self) -> int:
        """Minimum shared tokens for a sketch match: 3.5 standard deviations below the mean at the threshold."""
        stddev = math.sqrt(SKETCH_SIZE * self.threshold * (1 - self.threshold))
        return max(1, math.floor(SKETCH_SIZE * self.threshold - 3.5 * stddev))

    @property
    def runs(self) -> int:
        """Minimum number of independent runs needed to find a pair at the threshold with probability ``recall``."""
        shared_counts = np.arange(self.least_shared_tokens, SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [math.comb(SKETCH_SIZE, count) for count in shared_counts], float
        )
        pmf = (
            binomial_coeffs
            * self.threshold**shared_counts
            * (1 - self.threshold) ** (SKETCH_SIZE - shared_counts)
        )
        extra_child_prob, num_children = math.modf(self.fanout)
        survival_prob = np.ones(len(shared_counts))
        for _ in range(_PLANNED_DEPTH):
            branch_prob = shared_counts / SKETCH_SIZE * survival_prob
            survival_prob = 1 - (1 - branch_prob) ** num_children * (
                1 - extra_child_prob * branch_prob
            )
        for num_runs in range(1, _MAX_RUNS):
            if pmf @ (1 - (1 - survival_prob) ** num_runs) >= self.recall:
                return num_runs
        raise ValueError(
            f"The sketches are too short for a recall of {self.recall} at similarity {self.threshold}."
        )

    def candidate_edges(self, sets: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) connecting potentially similar sets, given rows of ``node`` and ``sketch``."""
        num_runs = self.runs

        def start_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from (
                    self._split_batch(batch, np.full(len(batch), run))
                    for run in range(num_runs)
                )

        def split_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                self._split_batch(batch, batch["path"].to_numpy()) for batch in batches
            )

        members = map_partitions(
            sets.selectExpr("node AS label", "sketch"), start_runs, _MEMBER_SCHEMA
        )
        edges = []
        while True:
            sizes = members.groupBy("path").count()
            oversized, count = materialize_with_count(
                sizes.where(col("count") > self.sets_per_task), "crowded_buckets"
            )
            if not count:
                return reduce(
                    DataFrame.union, edges, self._finish_in_tasks(members)
                ).distinct()
            flagged = join_lookup(members, oversized, ["path"], "left")
            local_edges = self._finish_in_tasks(
                flagged.where("count IS NULL").drop("count")
            )
            pivot_edges, unresolved = self._join_with_pivots(
                flagged.where("count IS NOT NULL").drop("count")
            )
            edges.append(materialize(local_edges.union(pivot_edges), "candidates"))
            members = map_partitions(unresolved, split_buckets, _MEMBER_SCHEMA)

    def _resemble(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.count_nonzero(left == right, axis=1) >= self.least_shared_tokens

    def _split(
        self, paths: np.ndarray, rows: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return child bucket paths and the member index for each. Sampling depends only on the parent path."""
        hashes = splitmix64(paths)
        child_counts = (self.fanout + hashes / 2.0**64).astype(np.int64)
        member_idx = np.repeat(np.arange(len(paths)), child_counts)
        branches = splitmix64(
            hashes[member_idx] + concat_ranges(child_counts).astype(np.uint64)
        )
        return (
            splitmix64(
                branches + sketches[rows[member_idx], branches % np.uint64(SKETCH_SIZE)]
            ).view(np.int64),
            member_idx,
        )

    def _split_batch(self, batch: pa.RecordBatch, paths: np.ndarray) -> Columns:
        child_paths, member_idx = self._split(
            paths, np.arange(len(batch)), _to_sketch_matrix(batch["sketch"])
        )
        return (
            child_paths,
            batch["label"].take(member_idx),
            batch["sketch"].take(member_idx),
        )

    def _join_with_pivots(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges to each oversized bucket's pivot, and the members of buckets that still need splitting."""

        def compare_sketches(sketch_pairs: pa.Array) -> Columns:
            sketches = _to_sketch_matrix(sketch_pairs)
            return [self._resemble(sketches[::2], sketches[1::2])]

        pivot_expr = F.min(struct(xxhash64("path", "sketch"), "label", "sketch")).alias(
            "pivot"
        )
        paired = join_lookup(
            members,
            materialize(members.groupBy("path").agg(pivot_expr), "pivots"),
            ["path"],
        )
        compared = with_arrow_columns(
            paired,
            concat("sketch", "pivot.sketch"),
            compare_sketches,
            "resembles boolean",
        )
        relabelled = materialize(
            compared.selectExpr(
                "path",
                "if(resembles, pivot.label, label) AS label",
                "sketch",
                "label AS former",
            ),
            "crowded_members",
        )
        mixed_buckets = (
            relabelled.groupBy("path")
            .agg(expr("min(label) != max(label) AS mixed"))
            .where("mixed")
        )
        unresolved = join_lookup(relabelled, mixed_buckets, ["path"]).select(
            "path", "label", "sketch"
        )
        return relabelled.where("label != former").select("former", "label"), unresolved

    def _finish_in_tasks(self, members: DataFrame) -> DataFrame:
        return map_whole_groups(members, ["path"], self._finish, "a long, b long")

    def _finish(self, members: pa.Table, offsets: np.ndarray) -> Columns:
        """Process a batch of buckets in memory, one recursion level at a time, and return their candidate edges."""
        paths = members["path"].to_numpy()
        sketches = _to_sketch_matrix(members["sketch"])
        labels, label_idx = np.unique(members["label"].to_numpy(), return_inverse=True)
        # Ordering by sketch checksum makes pivot selection independent of the input row order.
        rows = np.arange(len(members))
        roots = np.arange(len(labels))
        checksums = sketches.view("<u8").sum(axis=1)

        def merge_similar(left: np.ndarray, right: np.ndarray) -> None:
            disconnected = roots[label_idx[left]] != roots[label_idx[right]]
            left = left[disconnected]
            right = right[disconnected]
            similar = self._resemble(sketches[left], sketches[right])
            roots[:] = find_local_roots(
                len(labels),
                roots[label_idx[left[similar]]],
                roots[label_idx[right[similar]]],
            )[roots]

        while len(rows):
            order = np.lexsort(
                [splitmix64(checksums[rows] ^ paths.view(np.uint64)), paths]
            )
            rows, paths = rows[order], paths[order]
            offsets = run_offsets(paths)
            starts, ends = (
                np.repeat(bounds, np.diff(offsets))
                for bounds in (offsets[:-1], offsets[1:])
            )
            is_small = ends - starts <= BRUTE_FORCE_SETS
            positions = np.flatnonzero(is_small)
            for shift in range(1, BRUTE_FORCE_SETS):
                positions = positions[positions + shift < ends[positions]]
                merge_similar(rows[positions], rows[positions + shift])
            merge_similar(rows[~is_small], rows[starts[~is_small]])
            is_mixed = (
                np.bincount(
                    starts, roots[label_idx[rows]] != roots[label_idx[rows[starts]]]
                )[starts]
                > 0
            )
            rows = rows[is_mixed & ~is_small]
            paths = paths[is_mixed & ~is_small]
            paths, member_idx = self._split(paths, rows, sketches)
            rows = rows[member_idx]
        merged_idx = np.flatnonzero(roots != np.arange(len(labels)))
        return labels[merged_idx], labels[roots[merged_idx]]


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return Ragged.from_bytes(sketches, SKETCH_TOKEN_DTYPE).values.reshape(
        -1, SKETCH_SIZE
    )
