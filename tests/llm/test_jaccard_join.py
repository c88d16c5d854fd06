import random
from collections import Counter

import pytest

from rationlens.llm.chosen_path import ChosenPath
from rationlens.llm.components import connected_components
from rationlens.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from rationlens.llm.queries import similar_documents
from rationlens.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    brute_force_components,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


def expected_components(docs: list[tuple]) -> list[tuple]:
    docs = [
        (doc_id, (text or "").encode().lower().split())
        for doc_id, text in docs
        if doc_id is not None
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for _, words in docs
    ]
    adjacency = [
        [
            bool(left) and len(left & right) / len(left | right) >= 0.8
            for right in shingle_sets
        ]
        for left in shingle_sets
    ]
    return brute_force_components([doc_id for doc_id, _ in docs], adjacency)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.getrandbits(40)}" for _ in range(count)]


def replace_random_words(rng: random.Random, words: list[str], n_edits: int) -> str:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        generate_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_connected_components_of_chain_and_star_across_tasks(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(500, leaf) for leaf in range(100, 160)]
        + [(-7, 900)] * 2
    )
    result_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), edges_per_task=40
    )
    expected = [(node, 0) for node in range(61)] + [
        (node, 100) for node in (*range(100, 160), 500)
    ]
    assert_same_rows(result_df, [*expected, (-7, -7), (900, -7)])


def test_higher_recall_requires_more_runs():
    assert 1 < ChosenPath(0.8, 0.9).runs < ChosenPath(0.8, 0.995).runs
    with pytest.raises(ValueError, match="recall"):
        ChosenPath(0.8, 1.0).runs


def test_links_pairs_at_jaccard_threshold_but_not_below(spark):
    rng, docs = random.Random(0), []
    for pair in range(600):
        words = generate_words(rng, 104)
        docs += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 if pair < 500 else 83])),
        ]
    rows = find_similarity_classes(documents(spark, docs)).collect()
    assert sum(row.n_links for row in rows if row.doc_id < 1000) >= 995
    assert all(
        row.n_links == 0 and row.class_id == row.doc_id
        for row in rows
        if row.doc_id >= 1000
    )


def test_splitting_skewed_groups_preserves_links(spark):
    rng = random.Random(1)
    base, passage, chain = (generate_words(rng, count) for count in (150, 60, 400))
    texts = [
        replace_random_words(rng, base, rng.choice([1, 1, 1, 2, 3])) for _ in range(200)
    ] + [" ".join(base).upper()] * 100
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(1, 40))) for _ in range(80)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    docs = list(zip(rng.sample(range(10_000), len(texts)), texts))
    result_df = find_similarity_classes(
        documents(spark, docs), sets_per_task=120, members_per_block=30
    )
    assert_same_rows(result_df, expected_components(docs))


def test_handles_edge_case_rows(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (11, ""),
        (12, "z" * 30_000),
        (13, "Two  words"),
        (14, "two words\n"),
        (15, "two words more"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, docs), "digest", "node", "doc", "leads", "class_id"
    )
    assert_same_rows(find_similarity_classes(docs_df), expected_components(docs))
    deduplicated = Counter(docs) - Counter([docs[4], docs[11], docs[13]])
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [(*doc, *["extra"] * 5) for doc in deduplicated.elements()],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_classes(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, small_data):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(small_data, "documents")
    ]
    assert_same_rows(similar_documents(spark, small_data), expected_components(docs))
