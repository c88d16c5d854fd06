"""Test that a large upsert shuffles only the stored rows whose keys may match a change."""

import pytest

from rationlens.operators import joins
from rationlens.sources.batch_log import BatchLog, Table
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("words", [2, joins.BITMAP_WORDS])
def test_prefiltered_joins_match_plain_joins_despite_hash_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    join_keys = ["name", "no"]
    left_df = spark.range(900).selectExpr(
        "id", "nullif(string(id % 3), '2') AS name", "int(id % 300) AS no"
    )
    right_df = spark.range(0, 600, 5).selectExpr(
        "nullif(string(id % 3), '2') AS name", "id % 300 AS no"
    )
    for join_fn, how in (
        (joins.having_keys, "left_semi"),
        (joins.lacking_keys, "left_anti"),
    ):
        assert_same_rows(
            join_fn(left_df, right_df, join_keys),
            left_df.join(right_df, join_keys, how).select(left_df.columns),
        )


def test_large_upsert_filters_unchanged_rows_before_join(spark, tmp_path, monkeypatch):
    log = BatchLog(spark, str(tmp_path))
    table = Table("figures", "id bigint, version int", ("id",), "id")
    updates_df = spark.range(0, 200_000, 10).selectExpr("id", "1 AS version")
    log.commit({table: spark.range(200_000).selectExpr("id", "0 AS version")})
    log.commit({table: updates_df})
    join_input_counts = []
    original_join = type(updates_df).join

    def join_spy(df, other, on, how):
        if how in ("left_semi", "left_anti"):
            join_input_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(updates_df), "join", join_spy)
    assert dict(log.read(table).groupBy("version").count().collect()) == {
        0: 180_000,
        1: 20_000,
    }
    assert_same_rows(log.look_up(table, updates_df, ["id"]), updates_df)
    assert len(join_input_counts) == 2 and max(join_input_counts) < 41_000
