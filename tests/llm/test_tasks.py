import pytest

from rationlens.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, map_partitions

TEXT_BYTES = 10_000


@pytest.fixture
def largest_batch(spark):
    """Unset the session's batch size and yield a function that measures the largest batch sent to Python, in bytes."""

    def measure_max_batch_bytes() -> int:
        texts_df = spark.range(3000, numPartitions=1).selectExpr(
            f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
        )
        sizes_df = map_partitions(
            texts_df,
            lambda batches: ([[batch.nbytes]] for batch in batches),
            "bytes long",
        )
        return max(row.bytes for row in sizes_df.collect())

    spark.conf.unset(BATCH_BYTES_SETTING)
    yield measure_max_batch_bytes
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_batches_respect_default_byte_limit(largest_batch):
    assert largest_batch() == pytest.approx(BATCH_BYTES, abs=2 * TEXT_BYTES)


def test_session_batch_size_overrides_default(spark, largest_batch):
    spark.conf.set(BATCH_BYTES_SETTING, 2**20)
    assert largest_batch() == pytest.approx(2**20, abs=2 * TEXT_BYTES)
