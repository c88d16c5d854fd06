"""Find all links within groups of any size, without materializing pairs or sending a large group to a single task.

A large group is split into blocks, and each pair of blocks forms a tile that one task compares. A tile returns only
per-member link counts and enough edges to preserve connectivity. A group's *core* members are known to be pairwise
linked, so their links are counted without comparison and a huge group of near-duplicates takes linear time.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
)

from rationlens.llm.components import find_local_roots
from rationlens.llm.ragged import Ragged
from rationlens.llm.tasks import Columns, map_whole_groups
from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import materialize, materialize_with_count

# Takes the items of two blocks and returns a boolean matrix marking the linked pairs.
CompareFn = Callable[[Ragged, Ragged], np.ndarray]

MEMBERS_PER_BLOCK = 1024
VALUES_PER_BLOCK = 500_000

_BYTES_PER_LARGE_GROUP = 64


def find_large_groups(
    members: DataFrame, members_per_block: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return the groups larger than one block, for which finding a core is worth the cost."""
    return (
        members.groupBy("group")
        .agg(F.sum(_block_fraction(members_per_block)).alias("load"))
        .where("load > 1")
        .select("group")
    )


def find_links_in_groups(
    members: DataFrame, compare: CompareFn, members_per_block: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Compare members within each group. The input (group, node, weight, core and an array ``item``) is read twice.

    Returns rows of node, links and root. A node's ``links`` sum to the total weight of the other members linked to
    it, and the node-to-root edges have the same connected components as the full link graph.
    """
    block_fraction = _block_fraction(members_per_block)
    is_core = col("core")
    group_stats = members.groupBy("group").agg(
        ceil(F.sum(when(is_core, 0).otherwise(block_fraction)))
        .cast("int")
        .alias("outer_blocks"),
        ceil(F.sum(when(is_core, block_fraction).otherwise(0)))
        .cast("int")
        .alias("core_blocks"),
        F.sum(when(is_core, col("weight"))).alias("core_weight"),
        F.min(when(is_core, col("node"))).alias("core_root"),
        F.sum(block_fraction).alias("load"),
    )
    large_groups, num_large_groups = materialize_with_count(
        group_stats.where("load > 1").drop("load"), "large_groups"
    )
    with_stats = join_lookup(
        members,
        large_groups,
        ["group"],
        "left",
        num_large_groups * _BYTES_PER_LARGE_GROUP,
    )
    # Treat a small group as a single outer block and compare all its pairs.
    with_stats = with_stats.fillna({"outer_blocks": 1, "core_blocks": 0})
    with_stats = with_stats.withColumn("core", is_core & (col("core_blocks") > 0))

    # Outer (non-core) blocks are numbered first and pair with every block; core blocks pair only with outer blocks.
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    member_hash = F.hash("node", "group")
    block = when(is_core, outer_blocks + pmod(member_hash, core_blocks)).otherwise(
        pmod(member_hash, outer_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    replicated = (
        with_stats.where(outer_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
    )
    tiles = replicated.selectExpr(
        "group",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "node",
        "weight",
        "item",
    )
    schema = "node long, links long, root long"
    tile_links = map_whole_groups(
        tiles, ["group", "low", "high"], partial(_compare_tiles, compare), schema
    )
    core_links = with_stats.where(is_core).selectExpr(
        "node", "core_weight - weight", "core_root"
    )
    return materialize(tile_links.union(core_links), "links")


def _block_fraction(members_per_block: int) -> Column:
    """Return the fraction of a block's capacity that a member uses."""
    return greatest(lit(1 / members_per_block), size("item") / VALUES_PER_BLOCK)


def _compare_tiles(compare: CompareFn, rows: pa.Table, tiles: np.ndarray) -> Columns:
    low, high, block, node, weight = (
        rows[name].to_numpy() for name in ("low", "high", "block", "node", "weight")
    )
    items = Ragged.from_lists(rows["item"])
    links = np.zeros(len(rows), np.int64)
    root = node.copy()
    for start, end in pairwise(tiles.tolist()):
        left_idx, right_idx = (
            start + np.flatnonzero(block[start:end] == side[start])
            for side in (low, high)
        )
        if end - start < 2 or not len(left_idx) or not len(right_idx):
            continue
        left_items = items.take(left_idx)
        if low[start] == high[start]:
            is_linked = np.triu(compare(left_items, left_items), 1)
        else:
            is_linked = compare(left_items, items.take(right_idx))
        left_matches, right_matches = (
            side[match_idx]
            for side, match_idx in zip((left_idx, right_idx), np.nonzero(is_linked))
        )
        for src, dst in ((left_matches, right_matches), (right_matches, left_matches)):
            np.add.at(links, src, weight[dst])
        root[start:end] = node[
            start
            + find_local_roots(end - start, left_matches - start, right_matches - start)
        ]
    return node[links > 0], links[links > 0], root[links > 0]
