"""Tests for file I/O. All file contents, including the corrupt lines, are synthetic."""

import json
import os
from datetime import datetime
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest

from rationlens.plans.loading import load_files_by_path
from rationlens.plans.returns import prepare_state_years
from rationlens.plans.uploads import rejected_upload_lines
from rationlens.sources import batch_log, files, raw_files
from rationlens.sources.batch_log import BatchLog, Table
from rationlens.sources.csv_tables import read_csv, write_csv
from rationlens.sources.scratch import (
    RollingTable,
    new_scratch_path,
    get_checkpoint_dir,
)
from rationlens.sources.tables import (
    collect_bounded,
    read_panel,
    read_table,
    create_small_df,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import EDGE_CASE_STRINGS, make_upload_line
from tests.stopping import stopped_at


def write_lines(path: Path, *lines: str, ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        '"',
        "\n",
        "\r",
        "a\r\nb",
        '\\"',
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "x" * 100_000,
    ]
    doubles = [None, nan, inf, -inf, -0.0, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    rows = [(i, text, doubles[i % len(doubles)], text) for i, text in enumerate(texts)]
    df = create_small_df(spark, rows, "no int, first string, x double, last string")
    write_csv(df, str(tmp_path))
    assert list(
        map(
            repr,
            map(tuple, sorted(read_csv(spark, str(tmp_path), df.schema).collect())),
        )
    ) == [repr(row) for row in rows]
    assert {file.read_text().split("\n")[0] for file in tmp_path.glob("*.csv")} == {
        "no,first,x,last"
    }


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    write_lines(tmp_path / "b.txt", *map(str, range(1, 3001)))
    write_lines(tmp_path / "a.txt", "1", "2", ending="\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = raw_files.read_numbered_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (file_id, i, str(i))
        for file_id, count in ((1, 2), (2, 3000))
        for i in range(1, count + 1)
    ]
    assert_same_rows(lines_df.drop("modified_at"), expected)


def test_builds_state_years_from_raw_returns_and_household_sheet(spark, tmp_path):
    write_lines(
        tmp_path / "returns" / "1.csv",
        'Sl. No.,States/UTs,2019-20 - Allocation,2019-20 - Offtake,2019-20 - % of Offtake,"2021-22\n(upto May, 2021)"',
        '1,"Orrith, Upper",120.5,110,91.3,3',
        "2,Halvenor,NA,NA,NA,1",
        '3,Stray "quote,1,1,1,1',
        "Total,Total,120.5,110,91.3,4",
    )
    write_lines(
        tmp_path / "returns" / "2.csv",
        "\N{ZERO WIDTH NO-BREAK SPACE}States,2018-19 Allocation,2018-19 Offtake,2019-20 -Allocation,2019-20 - Offtake",
        "Halvenor,1,1,5,5",
        "Kālvēra,2,2,8,7",
    )
    sheet = write_lines(
        tmp_path / "sheet.csv",
        "Survey,,,,",
        "",
        ",,,,",
        "State,a,b,c,d",
        "Kālvēra,1,2,300,45",
    )
    data_dir = f"{tmp_path}/data"
    row_counts_df = load_files_by_path(
        spark, data_dir, returns=f"{tmp_path}/returns", households=sheet
    )
    assert_same_rows(row_counts_df, [("annual_returns", 8), ("household_sheet", 5)])
    expected = [
        ("Orrith, Upper", 2019, 120.5, 110.0, 50000.0),
        ("Kālvēra", 2019, 8.0, 7.0, 345.0),
    ]
    assert_same_rows(prepare_state_years(spark, data_dir), expected)


def test_raw_panel_maps_columns_by_header_and_keeps_invalid_rows(spark, tmp_path):
    panel_path = write_lines(
        tmp_path / "panel.csv",
        "month,state,district,commodity, allocation ,offtake,hh_count,leakage_pct",
        '3.0,"Orrith, ""Upper""",ORR_D01,Rice,inf,nan,12,0',
        "2.5, Halvenor ,,Dal,1.5,junk,1e12,0",
    )
    os.utime(panel_path, (0, 86_400))
    load_files_by_path(spark, str(tmp_path), panel=panel_path)
    columns = [
        "state",
        "district",
        "month",
        "allocation",
        "offtake",
        "hh_count",
        "rainfall",
        "reported_at",
    ]
    panel_df = read_panel(spark, str(tmp_path))
    assert panel_df.select("record_id").distinct().count() == 2
    assert_same_rows(
        panel_df.select(columns),
        [
            ('Orrith, "Upper"', "ORR_D01", 3, inf, nan, 12, None, datetime(1970, 1, 2)),
            (" Halvenor ", None, None, 1.5, None, None, None, datetime(1970, 1, 2)),
        ],
    )
    with pytest.raises(ValueError, match="lack the columns"):
        load_files_by_path(
            spark,
            str(tmp_path),
            panel=write_lines(tmp_path / "other.csv", "state,month", "Halvenor,1"),
        )


def test_loads_uploads_register_maps_and_aliases(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    geojson = json.dumps(
        {"features": [{"properties": {"NAME_1": "Halvenor"}}]}, indent=1
    )
    row_counts_df = load_files_by_path(
        spark,
        data_dir,
        uploads=write_lines(
            tmp_path / "upload.csv", make_upload_line(), "", make_upload_line(month="0")
        ),
        register=write_lines(
            tmp_path / "register.csv", "state,district_no", "Halvenor,7"
        ),
        maps=write_lines(tmp_path / "map.geojson", geojson, ending=""),
    )
    assert dict(row_counts_df.collect())["state_aliases"] == 5
    assert_same_rows(
        rejected_upload_lines(spark, data_dir),
        [(1, 3, "bad_key", "month", make_upload_line(month="0"))],
    )
    assert_same_rows(
        read_table(spark, data_dir, "district_register"), [("Halvenor", 7)]
    )
    assert_same_rows(read_table(spark, data_dir, "region_shapes"), [(1, geojson)])
    aliases_path = write_lines(
        tmp_path / "aliases.csv", "from,to", "A,B", "A,C", "lonely"
    )
    load_files_by_path(spark, data_dir, aliases=aliases_path)
    assert_same_rows(read_table(spark, data_dir, "state_aliases"), [("A", "B")])


def test_batch_log_reads_only_committed_batches_while_reusing_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "COMPACT_EVERY", 2)
    keyed = Table("keyed", "key int, batch int", ("key",))
    append_only = Table("appended", "key int, batch int")
    log = BatchLog(spark, str(tmp_path))
    written_rows = []

    def commit(rows):
        log.commit(
            dict.fromkeys(
                [keyed, append_only], create_small_df(spark, rows, keyed.schema)
            )
        )

    assert log.read(keyed).isEmpty()
    for batch_id in range(11):
        if batch_id == 7:
            with stopped_at("committed_odd.json"):
                commit([(99, -1)])
            assert_same_rows(log.read(append_only), written_rows)
        written_rows += [(batch_id, batch_id), (100 + batch_id % 2, batch_id)]
        commit(written_rows[-2:])
        assert_same_rows(log.read(keyed), dict(written_rows).items())
    assert_same_rows(log.read(append_only), written_rows)
    assert [
        len(list((tmp_path / name).glob("part=*"))) for name in ("keyed", "appended")
    ] == [6, 6]


def test_lookup_of_old_and_new_keys_avoids_full_scan(spark, tmp_path):
    table = Table("history", "id bigint", ("id",), sorted_by="id")
    log = BatchLog(spark, str(tmp_path))
    for batch_id in range(2):
        unsorted_id_expr = f"id * 7919 % 1000000 + {batch_id} * 1000000 AS id"
        log.commit(
            {
                table: spark.range(1_000_000, numPartitions=1).selectExpr(
                    unsorted_id_expr
                )
            }
        )
    keys_df = create_small_df(spark, [(5,), (1_999_999,), (2_000_001,)], "id bigint")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        matched_df = log.look_up(table, keys_df, ["id"])
        assert_same_rows(matched_df, [(5,), (1_999_999,)])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2 <= scan.metrics().apply("numOutputRows").value() <= 50_000


def test_truncated_commit_marker_falls_back_to_previous_batch(spark, tmp_path):
    (tmp_path / "committed_even.json").write_text('{"batch": 4}')
    (tmp_path / "committed_odd.json").write_text('{"bat')
    assert BatchLog(spark, str(tmp_path)).next_batch() == 5


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "rows")
    second_path = new_scratch_path(spark, "rows")
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )


def test_checkpoint_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 centres"):
        collect_bounded(spark.range(3), 2, "centres")


def test_rolling_table_keeps_only_latest_complete_version(spark):
    table = RollingTable("steps")
    first_df = table.replace(spark.range(3))
    second_df = table.replace(first_df.selectExpr("id + 1 AS id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(
            second_df.selectExpr("bigint(raise_error('stopped on purpose')) AS id")
        )
    assert not any(files.exists(spark, path) for path in first_df.inputFiles())
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
