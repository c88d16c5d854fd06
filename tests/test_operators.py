"""Compare generic operators with brute-force results on skewed data: a third of the rows share a key or value."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from rationlens.operators import joins, quantiles, regions
from rationlens.operators.dedupe import first_per_key, last_per_key
from rationlens.operators.evaluation import select_best, ranking_quality
from rationlens.operators.expansion import expand_to_panel
from rationlens.operators.pruning import build_range_filter
from rationlens.operators.ranking import top_n_per_group, with_row_number
from rationlens.operators.register import build_uniform_register
from rationlens.operators.silhouette import compute_silhouettes
from rationlens.plans.leakage import peer_outliers
from rationlens.sources.tables import create_small_df
from tests import by_hand
from tests.building import write_data_dir, numbered, make_report
from tests.comparing import assert_same_rows

FRACTIONS = [
    Fraction(0),
    Fraction(1, 10),
    Fraction(1, 2),
    Fraction(95, 100),
    Fraction(1),
]


def make_edge_case_doubles() -> list[float]:
    """Return doubles where a third are equal, a third are a few ULPs apart, and the rest span the full range."""
    rng = random.Random(3)
    near_equal = [1.0 + rng.randrange(50) * 2**-52 for _ in range(300)]
    wide_range = [
        rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)
    ]
    return [
        *[2.5] * 300,
        *near_equal,
        *wide_range,
        0.0,
        -0.0,
        5e-324,
        math.inf,
        -math.inf,
    ]


def exact_quantile(values, fraction):
    return sorted(values)[max(1, math.ceil(fraction * len(values))) - 1]


@pytest.fixture
def every_resolution(monkeypatch):
    monkeypatch.setattr(quantiles, "_FEW_ROWS", 1)


def test_quantiles_are_exact(spark, every_resolution):
    values = make_edge_case_doubles()
    rows = [(value, -value, None) for value in values] + [(math.nan, None, None)]
    df = create_small_df(spark, rows, "x double, minus double, nothing double")
    actual = quantiles.exact_quantiles(df, df.columns, FRACTIONS)
    assert set(actual) == {"x", "minus"}
    for name, column in {"x": values, "minus": [-value for value in values]}.items():
        expected = [exact_quantile(column, fraction) for fraction in FRACTIONS]
        assert actual[name] == [
            quantiles.Quantile(q, sum(x <= q for x in column), len(column))
            for q in expected
        ]


def test_quantile_with_rank_error_never_underestimates(spark):
    values = [1000 + random.Random(seed).random() for seed in range(3000)]
    df = create_small_df(spark, [[value] for value in values], "x double")
    actual = quantiles.exact_quantile(df, "x", Fraction(9, 10), rank_error=0.01)
    assert 2700 <= sorted(values).index(actual) + 1 <= 2730
    assert (
        quantiles.exact_quantile(
            df.repartition(3), "x", Fraction(9, 10), rank_error=0.01
        )
        == actual
    )


def test_group_quantiles_are_exact(spark, every_resolution):
    groups = {
        "large": make_edge_case_doubles(),
        None: [3.0, 1.0, 2.0],
        "single": [7.0],
        "equal": [4.0] * 30,
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("void", None)
    ]
    medians_df = quantiles.exact_group_quantile(
        create_small_df(spark, rows, "k string, x double"), ["k"], "x", Fraction(1, 2)
    )
    assert dict(medians_df.collect()) == {
        key: exact_quantile(values, Fraction(1, 2)) for key, values in groups.items()
    }


def test_deduplication_keeps_one_complete_row_per_key(spark):
    rows = [("a", 1, 5, None), ("a", 1, 4, "x"), ("a", 0, 9, "y"), (None, 2, 2, "z")]
    df = create_small_df(
        spark, rows, "key string, major int, minor int, payload string"
    )
    assert_same_rows(first_per_key(df, ["key"], ["major", "minor"]), rows[2:])
    last_df = last_per_key(
        df, ["key"], ["major", "minor"], F.count("*").alias("versions")
    )
    assert_same_rows(last_df, [(*rows[0], 3), (*rows[3], 1)])


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    rows = [
        ("hot" if i % 3 == 0 else [None, "a", "b", "c"][i % 4], (i * 37) % 400)
        for i in range(400)
    ]
    df = create_small_df(spark, rows, "key string, x int")
    groups = defaultdict(list)
    for key, x in sorted(rows, key=lambda row: -row[1]):
        groups[key].append((key, x, len(groups[key]) + 1))
    assert_same_rows(with_row_number(df, ["x"]), [(key, x, x + 1) for key, x in rows])
    assert_same_rows(
        with_row_number(df, [desc("x")], ["key"]), sum(groups.values(), [])
    )
    assert_same_rows(
        top_n_per_group(df, ["key"], [desc("x")], 2),
        sum((g[:2] for g in groups.values()), []),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "salted"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "HEAVIEST_KEYS", 2)
    facts = [
        ("hot" if row_id % 3 == 0 else [None, "a", "b", "absent"][row_id % 4], row_id)
        for row_id in range(200)
    ]
    lookup = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("b", 5), ("unused", 6)]
    expected = []
    for key, row_id in facts:
        matches = [value for lookup_key, value in lookup if lookup_key == key]
        expected += [
            (key, row_id, value)
            for value in matches or ([None] if how == "left" else [])
        ]
    input_dfs = create_small_df(spark, facts, "key string, no int"), create_small_df(
        spark, lookup, "key string, value int"
    )
    assert_same_rows(joins.join_lookup(*input_dfs, ["key"], how), expected)


def test_salted_join_spreads_skewed_key_across_tasks(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    facts_df = spark.range(0, 3000, numPartitions=16).select(
        expr("if(id % 3 = 0, 0, id) AS key")
    )
    joined_df = joins.join_lookup(
        facts_df, spark.range(3000).select(col("id").alias("key"), "id"), ["key"]
    )
    task_counts_df = (
        joined_df.select("key", spark_partition_id().alias("task"))
        .where("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in task_counts_df.collect()) <= 500


def test_silhouette_matches_pairwise_reference(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(size=(80, 2)) + 1e4, np.full((40, 2), 1e4 + 3)])
    labels = np.array([9, *rng.integers(0, 2, 79), *[4] * 20, *[5] * 20])
    rows = [(*map(float, point), int(label), 0) for point, label in zip(points, labels)]
    df = create_small_df(spark, rows, "x double, y double, several int, one int")
    actual = compute_silhouettes(df, ["x", "y"], ["several", "one"])
    assert actual["several"].value == pytest.approx(
        by_hand.silhouette(points, labels), abs=1e-9
    )
    assert (actual["several"].records, actual["several"].clusters_used) == (120, 5)
    assert (actual["one"].clusters_used, actual["one"].value) == (1, None)


def test_auc_matches_pairwise_reference(spark, many_partitions):
    rng = random.Random(8)
    labels = [
        (0, "none"),
        (0, "ghost"),
        (0, None),
        (1, "ghost"),
        (1, "diversion"),
        (1, None),
        (None, "ghost"),
    ]
    rows = [
        (*rng.choice(labels), 5.0 if i % 3 == 0 else float(rng.randrange(12)))
        for i in range(600)
    ]
    actual = ranking_quality(
        create_small_df(spark, rows, "is_fraud int, fraud_type string, score double"),
        "score",
    )
    negatives = [score for is_fraud, _, score in rows if is_fraud == 0]
    for fraud_type in ("ghost", "diversion", "any"):
        positives = [
            score
            for is_fraud, row_type, score in rows
            if is_fraud == 1 and fraud_type in (row_type, "any")
        ]
        assert actual[fraud_type] == (
            len(positives),
            len(negatives),
            pytest.approx(by_hand.auc(positives, negatives)),
        )
    assert actual["over_withdrawal"] == (0, len(negatives), None)


def test_select_best_prefers_first_on_ties_and_skips_missing_metrics():
    assert (
        select_best({"a": None, "b": 1.0, "c": 1.0, "d": math.nan}, highest=True) == "b"
    )
    assert select_best({"a": math.nan, "b": 2.0, "c": 1.0}, highest=False) == "c"
    assert select_best({"a": None}, highest=True) is None


def test_range_filter_covers_all_values_and_excludes_widest_gaps(spark):
    values = [-(2**63), *range(0, 100_000, 1000), 2**63 - 1]
    for keys in (values, values[1:-1], [7], []):
        range_filter = build_range_filter(
            create_small_df(spark, [[value] for value in keys], "id bigint"), "id"
        )
        probe_df = create_small_df(
            spark, [[value] for value in (*keys, -(2**40), 2**60)], "id bigint"
        )
        assert [row.id for row in probe_df.where(range_filter).collect()] == keys


def test_peer_outliers_uses_leave_one_out_stats_with_few_peers_and_unrelated_nulls(
    spark, tmp_path
):
    peers = [make_report(district=f"VEL_D{i}", offtake=9 + i / 10) for i in range(9)]
    outlier = make_report(district="VEL_D99", offtake=9e12, rainfall=None)
    (actual,) = peer_outliers(
        spark, write_data_dir(tmp_path, monthly_panel=numbered([*peers, outlier]))
    ).collect()
    assert (actual.district, actual.peers, actual.peer_mean) == ("VEL_D99", 9, 94.0)
    assert actual.deviations == pytest.approx((9e13 - 94) / np.std(range(9), ddof=1))


def test_nearest_region_match_is_case_insensitive(spark):
    states_df = create_small_df(spark, [["VELMARA"], ["Al"]], "mapped_name string")
    regions_df = create_small_df(
        spark,
        [["Alb"], ["Velmora"], ["Ketotala"], ["Ala"], ["velmara"]],
        "region_name string",
    )
    assert_same_rows(
        regions.with_nearest_region(states_df, regions_df),
        [("VELMARA", "velmara", 0), ("Al", "Ala", 1)],
    )


def test_panel_split_by_commodity_preserves_yearly_totals(spark):
    schema = (
        "state string, year int, allocation double, offtake double, hh_total double"
    )
    state_years_df = create_small_df(
        spark, [("Halvenor", 2019, 7200.0, 3600.0, 1000.0)], schema
    )
    panel_df = expand_to_panel(
        state_years_df,
        build_uniform_register(state_years_df, 3),
        months=12,
        split_commodities=True,
    )
    totals = panel_df.agg(
        F.count("*"), F.sum("allocation"), F.sum("offtake"), F.max("hh_count")
    ).first()
    assert tuple(totals) == pytest.approx((3 * 12 * 6, 7200, 3600, 333))
