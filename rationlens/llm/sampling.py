"""Sampling training data with a size limit that is independent of the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rationlens.llm.ragged import run_offsets
from rationlens.sources.scratch import materialize
from rationlens.sources.tables import collect_bounded, create_small_df

MAX_CLASSES = 1000


def sample_rows(
    df: DataFrame, sample_hash: Column, total_rows: int, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``total_rows`` rows, taking those with the smallest 64-bit ``sample_hash``.

    A map-side filter keeps only about twice that many rows, so the single task that sorts them stays small.
    """
    is_candidate = (sample_hash / 2.0**64 + 0.5) * total_rows < 2 * max_rows + 50
    return df.where(is_candidate).orderBy(sample_hash).limit(max_rows)


def sample_per_class(
    df: DataFrame, label_col: str, max_texts: int, max_bytes: int
) -> pa.Table:
    """Return a stratified sample of rows with distinct, untruncated texts and an equal quota for every class.

    The sample has at most ``max_texts`` rows and ``max_bytes`` bytes of ``text``; a text larger than its class's byte
    quota is never selected. Sampling is based on a hash of the text, so it is independent of ids, duplicates and
    partitioning. Rows with a null text or label are dropped.
    """
    spark = df.sparkSession
    sample_hash = shiftrightunsigned(xxhash64("text", label_col), 1)
    hashed = df.dropna(subset=["text", label_col]).withColumn("draw", sample_hash)
    sizes = hashed.select(
        xxhash64(label_col).alias("class"), "draw", octet_length("text").alias("bytes")
    )
    sizes = materialize(sizes.distinct(), "text_sizes")
    class_counts = collect_bounded(
        sizes.groupBy("class").count(), MAX_CLASSES, f"values of {label_col}"
    )
    text_quota, byte_quota = (
        limit // max(1, len(class_counts)) for limit in (max_texts, max_bytes)
    )

    # The hash estimates a text's rank in its class well enough to filter out most rows without sorting the class.
    with_counts = sizes.join(
        broadcast(create_small_df(spark, class_counts, "class long, count long")),
        "class",
    )
    estimated_rank = col("draw") / 2.0**63 * col("count")
    candidates = with_counts.where(
        (estimated_rank < 2 * text_quota + 50) & (col("bytes") <= byte_quota)
    )
    candidates = (
        candidates.drop("count")
        .toArrow()
        .sort_by([("class", "ascending"), ("draw", "ascending")])
    )
    class_ids, hashes, lengths = (column.to_numpy() for column in candidates.columns)
    selected_hashes = []
    for class_idx in np.split(np.arange(len(candidates)), run_offsets(class_ids)[1:-1]):
        top_idx = class_idx[:text_quota]
        selected_hashes += hashes[
            top_idx[np.cumsum(lengths[top_idx]) <= byte_quota], None
        ].tolist()

    sample_keys = broadcast(create_small_df(spark, selected_hashes, "draw long"))
    deduplicated = (
        hashed.join(sample_keys, "draw")
        .groupBy("draw")
        .agg(F.max(struct(*df.columns)).alias("row"))
    )
    return deduplicated.orderBy("draw").select("row.*").toArrow()
