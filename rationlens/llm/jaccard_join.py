"""Cluster documents by the Jaccard similarity of their word n-gram sets and keep one document per cluster."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
    xxhash64,
)

from rationlens.llm.chosen_path import SETS_PER_TASK, ChosenPath
from rationlens.llm.components import connected_components
from rationlens.llm.linking import (
    MEMBERS_PER_BLOCK,
    find_large_groups,
    find_links_in_groups,
)
from rationlens.llm.shingles import (
    deduplicate_shingles,
    pairwise_jaccard,
    hash_shingles,
    compute_minhash_sketches,
)
from rationlens.llm.tasks import Columns, with_arrow_columns
from rationlens.operators.joins import join_lookup
from rationlens.operators.partitioning import repartition_scan_if_needed
from rationlens.operators.ranking import top_n_per_group
from rationlens.sources.scratch import materialize, materialize_with_count

# Members sampled per large group. The group's centre consists of the shingles found in a majority of them.
_CENTRE_SAMPLE_SIZE = 9


def find_similarity_classes(
    docs: DataFrame,
    *,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    sets_per_task: int = SETS_PER_TASK,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return each document's doc_id, link count ``n_links`` and ``class_id``, the minimum doc_id in its component.

    Two documents are linked if the Jaccard similarity of their shingles is at least ``threshold``. Text is split on
    ASCII whitespace, A-Z are lowercased, and a text shorter than a shingle forms a single shingle. Identical texts are
    deduplicated before the search. A Chosen Path search, which finds a pair exactly at the threshold with probability
    ``recall``, groups the candidates. Links within a group are counted exactly, so none is below the threshold.

    Null, empty and blank texts have no links. Duplicate rows count as exact copies and are preserved. Rows with a null
    id are excluded, other columns are dropped, and empty input produces empty output.
    """
    search = ChosenPath(threshold, recall, sets_per_task)
    return _compute_classes(docs, words_per_shingle, search, members_per_block).select(
        "doc_id", "n_links", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
) -> DataFrame:
    """Keep one full row with the lowest id per class (see ``find_similarity_classes``), and all rows with a null id."""
    classes = _compute_classes(
        docs, words_per_shingle, ChosenPath(threshold, recall), MEMBERS_PER_BLOCK
    )
    duplicates = materialize(
        classes.where("n_links > 0").select("doc_id", "digest", "leads").distinct(),
        "duplicates",
    )
    keyed_docs = docs.select(struct("*").alias("doc"), "doc_id", _text_digest())
    flagged_docs = join_lookup(keyed_docs, duplicates, ["doc_id", "digest"], "left")
    representatives = flagged_docs.where("leads").dropDuplicates(["doc_id", "digest"])
    return (
        flagged_docs.where("leads IS NULL").unionByName(representatives).select("doc.*")
    )


def _text_digest() -> Column:
    return unhex(md5("text")).alias("digest")


def _compute_classes(
    docs: DataFrame, words_per_shingle: int, search: ChosenPath, members_per_block: int
) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> Columns:
        return [
            compute_minhash_sketches(hash_shingles(texts, words_per_shingle)).to_bytes()
        ]

    def compute_shingle_sets(texts: pa.Array) -> Columns:
        return [
            deduplicate_shingles(hash_shingles(texts, words_per_shingle)).to_lists()
        ]

    texts = repartition_scan_if_needed(
        docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    ).select("*", _text_digest())
    sketches = materialize(
        with_arrow_columns(texts, "text", compute_sketches, "sketch binary").drop(
            "text"
        ),
        "sketches",
    )
    by_digest = sketches.where(octet_length("sketch") > 0).groupBy("digest")
    sets = by_digest.agg(
        *map(
            expr,
            ["min(doc_id) AS doc_id", "count(*) AS weight", "first(sketch) AS sketch"],
        )
    )
    sets = materialize(sets.withColumn("node", monotonically_increasing_id()), "sets")

    groups = connected_components(search.candidate_edges(sets)).withColumnRenamed(
        "component", "group"
    )
    candidates = materialize(sets.drop("sketch").join(groups, "node"), "candidates")
    candidate_texts = join_lookup(
        texts, candidates, ["doc_id", "digest"]
    ).dropDuplicates(["node"])
    members = with_arrow_columns(
        candidate_texts, "text", compute_shingle_sets, "item array<long>"
    ).select("group", "node", "weight", "item")
    links = find_links_in_groups(
        _mark_core_members(
            materialize(members, "shingle_sets"), search.threshold, members_per_block
        ),
        lambda left, right: pairwise_jaccard(left, right) >= search.threshold,
        members_per_block,
    )
    return _build_document_results(sketches.drop("sketch"), sets.drop("sketch"), links)


def _mark_core_members(
    members: DataFrame, threshold: float, members_per_block: int
) -> DataFrame:
    """Flag members of large groups that are close enough to the group's centre to guarantee any two are linked.

    If two sets each miss at most m of the centre's c shingles and have at most e extra ones, their intersection is at
    least c - 2m and their union at most c + 2e. The bound is linear, so it also holds when m and e differ by member.
    """
    large_groups, num_large_groups = materialize_with_count(
        find_large_groups(members, members_per_block), "large_groups"
    )
    if not num_large_groups:
        return members.withColumn("core", lit(False))
    sample = top_n_per_group(
        join_lookup(members, large_groups, ["group"]),
        ["group"],
        [xxhash64("node")],
        _CENTRE_SAMPLE_SIZE,
    )
    shingle_counts = (
        sample.select("group", explode("item").alias("shingle"))
        .groupBy("group", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.where(
        col("count") > _CENTRE_SAMPLE_SIZE / 2
    ).groupBy("group")
    centres = materialize(
        majority_shingles.agg(collect_list("shingle").alias("centre")), "centres"
    )

    with_overlap = join_lookup(members, centres, ["group"], "left").withColumn(
        "shared", array_size(array_intersect("item", "centre"))
    )
    num_missing = array_size("centre") - col("shared")
    num_extra = array_size("item") - col("shared")
    is_core = array_size("centre") - 2 * num_missing > threshold * (
        array_size("centre") + 2 * num_extra
    )
    return materialize(
        with_overlap.select(
            *members.columns, coalesce(is_core, lit(False)).alias("core")
        ),
        "members",
    )


def _build_document_results(
    docs: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Join each distinct text's results back to its documents; ``leads`` flags a class's representative text and id."""
    components = connected_components(
        links.where("node != root").selectExpr("node AS a", "root AS b")
    )
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_sets = sets.join(link_counts, "node", "left").where(
        "links > 0 OR weight > 1"
    )
    linked_sets = materialize(
        linked_sets.withColumn("component", coalesce("component", "node")),
        "linked_sets",
    )
    representatives = linked_sets.groupBy("component").agg(
        F.min(struct("doc_id", "digest")).alias("leader")
    )
    classes = join_lookup(linked_sets, representatives, ["component"]).select(
        "digest",
        "leader",
        (coalesce("links", lit(0)) + col("weight") - 1).alias("n_links"),
    )
    return join_lookup(
        docs, materialize(classes, "classes"), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "digest",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader.doc_id, doc_id) AS class_id",
        "leader.doc_id = doc_id AND leader.digest = digest AS leads",
    )
