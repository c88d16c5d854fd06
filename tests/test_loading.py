"""Tests for loading raw files. All file contents, including the corrupted ones, are synthetic."""

import csv
import io
import json
from datetime import datetime
from math import inf, nan

from rationlens.plans.loading import load_raw_files
from rationlens.sources.tables import read_panel, read_table
from tests.building import write_data_dir
from tests.by_hand import query
from tests.comparing import assert_same_rows

RECEIVED_AT = datetime(2030, 1, 2, 3, 4)
CELL_COLUMNS = ["file_id", "record_no", "status", "cell_count", "cell_text"]


def load(spark, base_dir, kind: str, *contents: str | None):
    raw_files = [
        (file_id, kind, RECEIVED_AT, content)
        for file_id, content in enumerate(contents, 1)
    ]
    return load_raw_files(
        spark,
        write_data_dir(base_dir / "raw", raw_files=raw_files),
        output=f"{base_dir}/loaded",
    )


def test_quoted_newlines_do_not_split_records(spark, tmp_path):
    valid_csv = '\ufeff"States\r\nand UTs",b\r\n\r\n\n"say ""hi"", \\",, NA \n""\nlast,'
    records_df = load(
        spark, tmp_path, "return", valid_csv, 'a\n"cut\noff', None, "", "\ufeff"
    )
    expected = [
        (1, 1, "loaded", 2, "States\r\nand UTs|b"),
        (1, 2, "loaded", 3, 'say "hi", \\|| NA '),
        (1, 3, "loaded", 1, ""),
        (1, 4, "loaded", 2, "last|"),
        (2, 1, "loaded", 1, "a"),
        (2, 2, "rejected", None, None),
    ]
    assert_same_rows(records_df.select(CELL_COLUMNS), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/loaded/quarantine.parquet"),
        [(2, 2, "return", '"cut\noff')],
    )


def test_panel_records_are_parsed_using_each_files_header(spark, tmp_path):
    first_csv = " month ,note,state,offtake\n12.0,x, A ,-INF\n2.5,x,,NaN\n1,x\n1,x,A,2,3\n3e9,x,A,12d\n"
    records_df = load(
        spark, tmp_path, "panel", first_csv, "offtake\n .5 ", "state,month\n", '"state'
    )
    expected = [
        (1, 2, "loaded", " A ", 12, -inf),
        (1, 3, "loaded", None, None, nan),
        (1, 4, "rejected", None, None, None),
        (1, 5, "rejected", None, None, None),
        (1, 6, "loaded", "A", None, None),
        (2, 2, "loaded", None, None, 0.5),
    ]
    assert_same_rows(
        records_df.select(
            "file_id", "record_no", "status", "state", "month", "offtake"
        ),
        expected,
    )
    panel_rows = read_panel(spark, f"{tmp_path}/loaded").collect()
    assert len({row.record_id for row in panel_rows}) == 4 and {
        row.reported_at for row in panel_rows
    } == {RECEIVED_AT}


def test_map_file_loads_as_one_record_and_rerun_overwrites_tables(spark, tmp_path):
    geojson = json.dumps(
        {
            "features": [
                {"properties": {"NAME_1": name}}
                for name in ("b", "É", "b", None, 7, "Z")
            ]
        }
    )
    records_df = load(spark, tmp_path, "map", geojson, geojson[:-1], "{}", "")
    expected = [
        (1, 1, "loaded", 3, "Z|b|É"),
        (2, 1, "rejected", None, None),
        (3, 1, "loaded", 0, ""),
    ]
    assert_same_rows(records_df.select(CELL_COLUMNS), expected)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/loaded", "region_shapes"),
        [(1, geojson), (3, "{}")],
    )
    assert load(spark, tmp_path, "map").isEmpty()


def test_sample_data_parsing_matches_python_csv_reader(spark, medium_data):
    expected = []
    for file in query(
        "SELECT * FROM raw_files WHERE kind <> 'map' AND content <> ''", medium_data
    ).itertuples():
        records = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(file.content.removeprefix("\ufeff"), newline="")
                ),
            )
        )
        for record_no, cells in enumerate(records, 1):
            is_truncated = record_no == len(records) and file.content.count('"') % 2
            is_rejected = is_truncated or (
                file.kind == "panel" and len(cells) != len(records[0])
            )
            cell_summary = (
                (None, None)
                if is_rejected or file.kind == "panel"
                else (len(cells), "|".join(cells))
            )
            if file.kind != "panel" or record_no > 1:
                expected.append(
                    (
                        file.file_id,
                        record_no,
                        "rejected" if is_rejected else "loaded",
                        *cell_summary,
                    )
                )
    assert_same_rows(
        load_raw_files(spark, medium_data).where("kind != 'map'").select(CELL_COLUMNS),
        expected,
    )
