import pytest

import corpus_pipeline
from rationlens.llm.tables import SCHEMAS, read_corpus_table
from rationlens.sources.scratch import materialize
from rationlens.sources.tables import create_small_df, table_path
from tests.llm.corpora import EDGE_CASE_DOCS, read_sample_rows, with_conflicting_columns


@pytest.fixture(scope="module")
def stages(spark, small_data) -> dict[str, list]:
    """Return each stage's output rows for the sample data, extended with edge-case rows and conflicting columns."""
    edge_case_rows = [
        (doc_id and -doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_DOCS
    ]
    docs_df = read_corpus_table(spark, small_data, "documents").union(
        create_small_df(spark, edge_case_rows, SCHEMAS["documents"])
    )
    docs_df = with_conflicting_columns(
        docs_df,
        "score",
        "predicted",
        "toxic",
        "lang_pred",
        "digest",
        "doc",
        "piece",
        "length",
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_data), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_filters_only_remove_rows(stages):
    *filtered, _ = stages.values()
    for before, after in zip(filtered, filtered[1:]):
        assert after[0].__fields__ == before[0].__fields__
        assert set(after) <= set(before) and len(after) > 0.8 * len(before)


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(stages, small_data):
    retained_ids = {row.doc_id for row in stages["toxicity"]}
    labels = read_sample_rows(small_data, "labels")
    clean_retained, toxic_retained = (
        [row["doc_id"] in retained_ids for row in labels if row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(clean_retained) >= 0.95 * len(clean_retained) and sum(
        toxic_retained
    ) < 0.5 * len(toxic_retained)


def test_language_filter_drops_texts_without_letters(stages):
    assert {-1, -2, -3} <= {
        row.doc_id for row in set(stages["toxicity"]) - set(stages["language_id"])
    }


def test_deduplication_removes_duplicate_texts(stages):
    before, after = (
        [row.text for row in stages[name]]
        for name in ("language_id", "near_duplicates")
    )
    assert len(set(before)) < len(before) and len(set(after)) == len(after)


def test_packs_all_remaining_documents(stages, library_tokenizer):
    docs = stages["near_duplicates"]
    pieces = stages["packing"]
    assert {piece.doc_id for piece in pieces} == {doc.doc_id for doc in docs}
    assert sum(piece.length for piece in pieces) == sum(
        len(library_tokenizer.encode(doc.text)) + 1 for doc in docs
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for table in ("documents", "labels"):
        create_small_df(spark, [], SCHEMAS[table]).write.parquet(
            table_path(tmp_path, table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
