"""Join a large table with potentially skewed keys to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from rationlens.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

# Keys with more rows than this are salted across several tasks. Only the most frequent keys are considered: any other
# key accounts for less than 0.1% of the rows and is joined without salting.
ROWS_PER_SALT = 1_000_000
HEAVIEST_KEYS = 1_000

# Key sets larger than this are summarized in a hash bitmap of at most BITMAP_WORDS 64-bit words.
FEW_KEYS = 10_000
BITMAP_WORDS = 2**21


def measure_size_bytes(rows: DataFrame) -> int:
    """Return the size of the rows in bytes as uncompressed JSON, measured rather than estimated."""
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table using a null-safe inner or left join.

    The lookup is broadcast if it fits within ``BROADCAST_BYTES``. Otherwise both sides are shuffled, with hot keys
    salted across several tasks. The lookup is read twice unless ``lookup_bytes`` is provided, so materialize it
    first if it is expensive to compute.
    """
    size_bytes = measure_size_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    if size_bytes <= BROADCAST_BYTES:
        return _null_safe_join(fact_df, broadcast(lookup_df), keys, how)
    return salted_join(fact_df, lookup_df, keys, how)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe sort-merge join, salting hot keys to reduce skew.

    Use this instead of ``join_lookup`` to skip the size check when the lookup is known to grow with the fact table.
    """
    salt_counts = fact_df.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).cast("int").alias("_salts")
    )
    hot_keys = materialize(
        salt_counts.where("_salts > 1").orderBy(desc("_salts")).limit(HEAVIEST_KEYS),
        "heavy_keys",
    )
    num_salts = coalesce("_salts", lit(1))
    # Salting by partition ID also distributes duplicate rows and is stable across task retries.
    salted_facts = _null_safe_join(
        fact_df, broadcast(hot_keys), keys, "left"
    ).withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = _null_safe_join(
        lookup_df, broadcast(hot_keys), keys, "left"
    ).withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _null_safe_join(
        salted_facts.drop("_salts"),
        replicated_lookup.drop("_salts").hint("merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def having_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Run a semi join with a bitmap prefilter, so only candidate matches are shuffled. ``wanted`` is read twice.

    If another join on the same keys follows, pass ``exact=False`` to apply only the prefilter. The result may then
    include false positives, and ``wanted`` is read once.
    """
    _, candidates_df = _split_by_key_bitmap(rows, wanted, keys)
    return (
        candidates_df.join(wanted, list(keys), "left_semi").select(rows.columns)
        if exact
        else candidates_df
    )


def lacking_keys(
    rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an anti join that shuffles only candidate matches. Both sides are read several times."""
    if unwanted.count() <= FEW_KEYS:
        return rows.join(unwanted, list(keys), "left_anti").select(rows.columns)
    unmatched_df, candidates_df = _split_by_key_bitmap(rows, unwanted, keys)
    return unmatched_df.unionByName(
        candidates_df.join(unwanted, list(keys), "left_anti")
    )


def _split_by_key_bitmap(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidate matches using a broadcast bitmap of the keys in ``others``."""
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    word_index = pmod(shiftright(key_hash, 6), BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = others.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed_df = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_absent = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == 0
    return probed_df.where(is_absent).select(rows.columns), probed_df.where(
        ~is_absent
    ).select(rows.columns)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
