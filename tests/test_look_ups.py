"""Joining a batch to stored rows avoids redundant scans, shuffles and parsing.

All reports and upload lines, including the corrupted ones, are synthetic test data.
"""

import re
from datetime import datetime
from pathlib import Path

import pytest

from rationlens.operators import joins
from rationlens.operators.pruning import (
    MOST_RANGES,
    SORT_KEY_BOUNDS,
    build_range_filter,
)
from rationlens.plans import uploads
from rationlens.sources import batch_log
from rationlens.sources.scratch import materialize
from rationlens.sources.tables import create_small_df
from rationlens.streaming.totals import stream_standing_totals
from rationlens.streaming.uploads import stream_ingest_uploads
from tests.building import write_data_dir, numbered, make_report
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import (
    REPORTED_AT,
    make_edge_case_reports,
    make_edge_case_uploads,
    make_upload_line,
)
from tests.test_against_sql import SQL_BY_JOB
from tests.test_streams import add_input_file


def operators(df) -> list[str]:
    """Return the physical plan's operator names, excluding the plans of any cached inputs."""

    def walk(node) -> list[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        children = node.children()
        return [
            node.nodeName().strip(),
            *(name for i in range(children.size()) for name in walk(children.apply(i))),
        ]

    return walk(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def large_joins(spark):
    """Disable automatic broadcast joins to simulate large tables. Explicit broadcast hints still apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def writes(monkeypatch, large_joins):
    """Record the plan operators of the latest write to each table."""
    plans, replace_table = {}, batch_log.replace_table

    def replace_table_spy(df, path):
        plans[Path(path).parent.name] = operators(df)
        return replace_table(df, path)

    monkeypatch.setattr(batch_log, "replace_table", replace_table_spy)
    return plans


@pytest.fixture
def caches(spark, monkeypatch, large_joins):
    """Record the plan operators of each persisted DataFrame."""
    plans, df_class = [], type(spark.range(0))
    persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: plans.append(operators(df.select("*"))) or persist(df),
    )
    return plans


@pytest.fixture
def fetches(spark, monkeypatch):
    """Record each DataFrame on which count() or collect() is called."""
    fetched_dfs, df_class = [], type(spark.range(0))
    for name in ("count", "collect"):
        monkeypatch.setattr(
            df_class,
            name,
            lambda df, action=getattr(df_class, name): fetched_dfs.append(df)
            or action(df),
        )
    return fetched_dfs


@pytest.fixture
def colliding_hashes(monkeypatch):
    """Force many false positives in the bitmap and range filters used by lookups."""
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    monkeypatch.setattr("rationlens.operators.pruning.MOST_RANGES", 1)


def test_range_filter_with_max_ranges_stays_under_jit_limit(spark, capsys):
    keys_df = spark.range(0, 10 * MOST_RANGES, 10)
    stored_df = materialize(
        spark.range(10 * MOST_RANGES).selectExpr("if(id % 10 = 5, NULL, id) AS id"),
        "stored",
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        filtered_df = stored_df.where(build_range_filter(keys_df, "id"))
        filtered_df.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert_same_rows(filtered_df, keys_df)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "wanted", [[], [5000], [SORT_KEY_BOUNDS[0], 5000, SORT_KEY_BOUNDS[1]], [-7, 2**30]]
)
def test_range_filter_with_known_bounds_is_built_in_one_pass(spark, fetches, wanted):
    range_filter = build_range_filter(
        create_small_df(spark, [[value] for value in wanted], "id int"),
        "id",
        SORT_KEY_BOUNDS,
    )
    assert len(fetches) == 1
    probe_df = create_small_df(
        spark, [[value] for value in (*wanted, None, 90_000)], "id int"
    )
    assert [row.id for row in probe_df.where(range_filter).collect()] == wanted


def test_merge_joins_lines_and_slots_once(
    spark, odd_data, tmp_path, monkeypatch, writes, colliding_hashes
):
    job = uploads.merge_uploads_into_panel
    df_class = type(spark.range(0))
    rdd_source_dfs = []
    monkeypatch.setattr(
        df_class,
        "rdd",
        property(
            lambda df, rdd=df_class.rdd: rdd_source_dfs.append(df) or rdd.__get__(df)
        ),
    )
    for lines in (make_edge_case_uploads()[1::2], make_edge_case_uploads()):
        data_dir = write_data_dir(
            tmp_path / "data",
            monthly_panel=make_edge_case_reports(),
            panel_uploads=lines,
        )
        merged_df = job(spark, data_dir, output=f"{tmp_path}/merged")
        assert not [
            name for df in rdd_source_dfs for name in operators(df) if "Join" in name
        ]
        assert (
            writes["panel"].count("SortMergeJoin"),
            writes["panel"].count("Exchange"),
        ) == (1, 3)
    assert_matches_sql(merged_df, SQL_BY_JOB[job], odd_data)


def test_merge_handles_null_and_duplicate_line_numbers_and_batches_without_valid_lines(
    spark, tmp_path
):
    reports = numbered(
        [make_report(month=81, commodity="Dal"), make_report(state=None)]
    )
    filed_at = datetime(2019, 2, 3)

    def merge(lines):
        data_dir = write_data_dir(
            tmp_path / "data", monthly_panel=reports, panel_uploads=lines
        )
        merged_df = uploads.merge_uploads_into_panel(
            spark, data_dir, output=f"{tmp_path}/merged"
        )
        return merged_df.select("month", "offtake", "as_of", "outcome")

    assert_same_rows(
        merge([(1, 1, REPORTED_AT, None), (1, 2, REPORTED_AT, "")]),
        [(81, 9.0, filed_at, "kept")],
    )
    lines = [
        (2, None, REPORTED_AT, make_upload_line(offtake="1")),
        (2, 1, REPORTED_AT, make_upload_line(month="82", offtake="2")),
        (2, 1, REPORTED_AT, make_upload_line(month="82", offtake="3")),
        (2, 2, None, make_upload_line(month="83", offtake="4")),
    ]
    expected = [
        (81, 1.0, REPORTED_AT, "updated"),
        (82, 3.0, REPORTED_AT, "inserted"),
        (83, 4.0, None, "inserted"),
    ]
    assert_same_rows(merge(lines * 2), expected)


def test_incoming_reports_join_stored_reports_without_reshuffling(
    spark, tmp_path, caches, colliding_hashes
):
    data_dir = write_data_dir(tmp_path / "data")
    root = f"{tmp_path}/root"
    for batch_no in range(3):
        add_input_file(
            data_dir,
            "monthly_panel",
            str(batch_no),
            make_edge_case_reports()[batch_no::3],
        )
    assert_matches_sql(
        stream_standing_totals(spark, data_dir, root=root),
        SQL_BY_JOB[stream_standing_totals],
        data_dir,
    )
    second_plan, third_plan = [plan for plan in caches if "SortMergeJoin" in plan]
    for changes_plan in (second_plan, third_plan):
        # One shuffle builds the bitmap; the other repartitions the stored reports that pass the bitmap filter.
        assert [
            changes_plan.count(name)
            for name in ("InMemoryTableScan", "SortMergeJoin", "Exchange")
        ] == [2, 1, 2]


def test_totals_handle_duplicate_reports_null_keys_and_batches_without_valid_slots(
    spark, tmp_path
):
    data_dir = write_data_dir(tmp_path / "data")
    root = f"{tmp_path}/root"
    initial_reports = numbered([make_report(), make_report(month=2, reported_at=None)])
    null_key_reports = numbered(
        [
            make_report(**{name: None})
            for name in ("state", "district", "commodity", "month")
        ],
        first=3,
    )
    duplicate_id_reports = numbered(
        [make_report(offtake=9.5), make_report(month=2, offtake=None)]
    )
    for batch_no, reports in enumerate(
        [
            initial_reports * 2,
            null_key_reports,
            [],
            initial_reports + duplicate_id_reports,
        ]
    ):
        add_input_file(data_dir, "monthly_panel", str(batch_no), reports)
    expected = [
        ("Velmara Plains", 1, 1, 1, 10.0, 9.5),
        ("Velmara Plains", 2, 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(
        stream_standing_totals(spark, data_dir, root=root, batches=4), expected
    )


def test_upload_batch_avoids_redundant_actions_and_joins(
    spark, tmp_path, caches, writes, fetches, colliding_hashes
):
    data_dir = write_data_dir(tmp_path / "data")
    root = f"{tmp_path}/root"
    lines = [
        *make_edge_case_uploads(),
        *[(file_id, 1, REPORTED_AT, make_upload_line()) for file_id in range(10, 200)],
    ]
    for batch_no in range(3):
        add_input_file(data_dir, "panel_uploads", str(batch_no), lines[batch_no::3])
    counts_df = stream_ingest_uploads(spark, data_dir, root=root)
    # Each batch after the first needs two passes to build its range filter; the final read counts changed tally rows.
    assert len(fetches) == 5
    assert [sum("Join" in name for name in plan) for plan in caches] == [
        0,
        0,
        0,
        2,
        0,
        2,
    ]
    assert "SortMergeJoin" not in writes["tally"]
    assert_matches_sql(counts_df, SQL_BY_JOB[stream_ingest_uploads], data_dir)


def test_upload_counts_handle_null_text_null_and_duplicate_line_numbers_and_empty_batches(
    spark, tmp_path
):
    data_dir = write_data_dir(tmp_path / "data")
    root = f"{tmp_path}/root"
    lines = [
        (1, 1, REPORTED_AT, None),
        (1, None, REPORTED_AT, "cut"),
        (2, 1, REPORTED_AT, make_upload_line()),
        (2, 1, REPORTED_AT, "cut"),
    ]
    for batch_no, batch_lines in enumerate([lines * 2, [], lines]):
        add_input_file(data_dir, "panel_uploads", str(batch_no), batch_lines)
    # Lines with a null line number cannot be deduplicated across batches.
    expected = [(1, 3, 0, 1, 2, 0, 0, 0), (2, 2, 1, 0, 1, 0, 0, 0)]
    assert_same_rows(stream_ingest_uploads(spark, data_dir, root=root), expected)


def test_batch_is_parsed_once_and_cached_for_later_writes(spark, tmp_path, monkeypatch):
    replace_table = batch_log.replace_table
    cache_hits = []

    def replace_table_spy(df, path):
        cached_relation = (
            df._jdf.queryExecution().withCachedData().collectLeaves().head()
        )
        cache_hits.append(cached_relation.cacheBuilder().isCachedColumnBuffersLoaded())
        return replace_table(df, path)

    monkeypatch.setattr(batch_log, "replace_table", replace_table_spy)
    stream_ingest_uploads(
        spark,
        write_data_dir(tmp_path, panel_uploads=make_edge_case_uploads()),
        batches=1,
    )
    assert cache_hits == [False, True, True, True]
