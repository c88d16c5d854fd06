"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, octet_length, sha2

from rationlens.llm.bpe import (
    PACKED_ID_DTYPE,
    BpeTokenizer,
    decode_ids,
    encode_texts,
    resolve_tokenizer_path,
)
from rationlens.llm.embedding_dedup import find_near_duplicate_vectors
from rationlens.llm.graph_search import find_nearest_neighbours
from rationlens.llm.jaccard_join import find_similarity_classes
from rationlens.llm.language import fit_language_identifier, identify_languages
from rationlens.llm.lattice import PieceModel
from rationlens.llm.licenses import fit_license_scanner, scan_licenses
from rationlens.llm.lm_scoring import fit_language_model, score_documents
from rationlens.llm.packing import split_into_pieces, pack_pieces
from rationlens.llm.tables import in_fold, read_corpus_table
from rationlens.llm.toxicity import fit_toxicity, score_toxicity
from rationlens.operators.partitioning import repartition_scan_if_needed

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and the digests of its ids and decoded text."""
    tokenizer = BpeTokenizer.from_file(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded = encode_texts(_read_texts(spark, data_dir), tokenizer, packed=True)
    return decode_ids(encoded.select("doc_id", "ids"), tokenizer).select(
        "doc_id",
        (octet_length("ids") / PACKED_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning each piece's placement and the checksum of its ids."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces = split_into_pieces(
        docs, BpeTokenizer.from_file(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one of five folds from training."""
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)
    scored = score_toxicity(_read_texts(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    held_out = in_fold(2, 4)
    identifier = fit_language_identifier(
        read_corpus_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), identifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and link count, at a cosine threshold of 0.93 within its label."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence families and notices of every document."""
    scanner = fit_license_scanner(read_corpus_table(spark, data_dir, "documents"))
    return scan_licenses(_read_texts(spark, data_dir), scanner).drop("text")


def document_likelihoods(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with subword lattice and word-count models, holding out one of seven folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_language_model(
        docs.where(~held_out),
        PieceModel.from_file(resolve_tokenizer_path(PIECES_FILE, tokenizer_dir)),
    )
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan_if_needed(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
