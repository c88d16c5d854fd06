"""Deterministic, hash-based random values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from rationlens.functions.columns import ColumnOrName


def keyed_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1) that depends only on the row's key, the seed and the salt.

    Unlike ``rand``, the value is stable across repartitioning and task retries.
    Different salts produce independent values.
    """
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(key_hash, 11) / float(2**53)
