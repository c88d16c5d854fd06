"""Deterministic sampling based only on the seed and record IDs, independent of row order and partitioning."""

from pyspark.sql import DataFrame

from rationlens.domain import SEED
from rationlens.functions.draws import keyed_uniform


def sample_fraction(rows: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Return a Bernoulli sample, keeping each row independently with probability ``fraction``."""
    return rows.where(keyed_uniform("record_id", seed, "sample_fraction") < fraction)


def sample_size(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Each task holds at most ``size`` rows as long as this is the last transformation. Adding columns to the sample
    can trigger a full sort instead.
    """
    return rows.orderBy(
        keyed_uniform("record_id", seed, "sample_size"), "record_id"
    ).limit(size)
