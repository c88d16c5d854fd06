"""Deduplication by key.

Both operators are aggregations, so map-side partial aggregation reduces the rows before the shuffle and skewed keys
cost no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

KEY_HASH = "key_hash"


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that both operators prepend to the keys for partitioning and sorting.

    Include it in their ``aggregates`` so that a join on ``KEY_HASH`` and the keys can reuse the result's partitioning.
    """
    return xxhash64(*keys).alias(KEY_HASH)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with optional aggregates over all rows for that key."""
    return _deduplicate_by_key(df, keys, order_by, F.min, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with optional aggregates over all rows for that key."""
    return _deduplicate_by_key(df, keys, order_by, F.max, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    payload_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    # This aggregation sorts by its keys. A leading hash avoids nearly all string comparisons.
    grouped = df.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)
    deduped_df = grouped.agg(
        agg_fn(struct(*order_by, *payload_columns)).alias("_picked"), *aggregates
    )
    agg_columns = [
        name
        for name in deduped_df.columns
        if name not in ("_key_hash", "_picked", *keys)
    ]
    return deduped_df.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns],
        *agg_columns,
    )
