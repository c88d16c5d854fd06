"""Pipeline that turns raw documents into packed training sequences.

The stages run in order: toxicity filtering, language filtering, near-duplicate removal and sequence packing. Each
stage's output is materialized as Parquet and read back by the next stage.

The filters preserve all input columns, regardless of name, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from rationlens.llm.jaccard_join import drop_near_duplicates
from rationlens.llm.language import fit_language_identifier, filter_by_language
from rationlens.llm.queries import build_packing_manifest
from rationlens.llm.tables import read_corpus_table
from rationlens.llm.toxicity import drop_toxic, fit_toxicity
from rationlens.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels table and drop documents predicted to be toxic. Empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the corpus and drop documents with no letters or no dominant known language."""
    return filter_by_language(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates, including repeated rows."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest for the retained documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
