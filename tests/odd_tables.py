"""Input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
from datetime import datetime, timedelta
from math import inf, nan

from rationlens.domain import AMOUNT_COLUMNS, CONTEXT_COLUMNS
from rationlens.sources.tables import REPORT_FIELDS
from tests.building import numbered, make_report, make_baseline_reports

NBSP = "\N{NO-BREAK SPACE}"
REPORTED_AT = datetime(2026, 9, 7)

EDGE_CASE_STRINGS = [
    "",
    " ",
    "All",
    " All",
    "NA",
    "null",
    f"\tVelmara Plains{NBSP}\r\n",
    "VELMARA PLAINS",
    "Velmra Plains",
    "Kālvēra",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{EAR OF RICE} land",
    'Orrith, "Upper"\nVorn',
    '""',
    "back\\slash\\",
    "#1\rlone return",
    "a/b=c%",
]


def make_edge_case_reports() -> list[dict]:
    """Build baseline reports around the training cutoff, a skewed key with a third of all rows, and data quality issues."""
    double_columns = (*AMOUNT_COLUMNS, *CONTEXT_COLUMNS)
    reports = [
        report
        for report in make_baseline_reports(range(62, 101))
        if report["record_id"] % 17
    ]
    reports += [
        make_report(
            month=81, commodity="Dal", reported_at=REPORTED_AT - timedelta(days=i % 3)
        )
        for i in range(170)
    ]
    reports += [
        make_report(**{"month": 70 + i, name: None})
        for i, name in enumerate(REPORT_FIELDS)
    ]
    reports += [
        make_report(
            month=75 + i,
            district=f"VEL_D0{1 + position}",
            reported_at=datetime(2033, 1, 1),
            **{name: value},
        )
        for i, name in enumerate(double_columns)
        for position, value in enumerate((nan, inf, -inf))
    ]
    reports += [
        make_report(state=text, month=85, rainfall=10.0 * i)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    reports += [
        make_report(district=text, month=86, storage_loss=0.3 * i)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    reports += [
        make_report(commodity=text, month=87) for text in ("", "rice", " Rice ")
    ]
    reports += [
        make_report(month=month) for month in (-13, 0, 1, 64, 128, 180, 181, 999, 2**30)
    ]
    reports += [
        make_report(month=88, commodity="Sugar", **overrides)
        for overrides in (
            {"allocation": 0.0},
            {"allocation": -0.0, "offtake": -0.0},
            {"allocation": 5e-324},
            {"allocation": -4.0, "offtake": -5.0},
            {"allocation": 800.0, "offtake": 1.0},
            {"hh_count": 0},
            {"hh_count": -2000},
            {"offtake": 11.0, "is_fraud": 2, "fraud_type": "Ghost"},
            {"offtake": 5.0, "is_fraud": 1, "fraud_type": None},
            {"offtake": 15.0, "is_fraud": 0, "fraud_type": "ghost"},
            {"is_fraud": 1, "fraud_type": "diversion"},
        )
    ]
    # Ghost-fraud quarters: one complete, one missing a month, and one ending just below the bulk offtake threshold.
    offtake_by_month = {
        91: 0.0,
        92: 0.0,
        93: 15.0,
        94: 0.0,
        96: 18.0,
        97: 0.0,
        98: 0.0,
        99: 14.999,
    }
    reports += [
        make_report(commodity="Wheat", month=month, offtake=offtake)
        for month, offtake in offtake_by_month.items()
    ]
    # A run of outliers with tied scores, reported on either side of a week boundary.
    reports += [
        make_report(
            commodity="Kerosene",
            month=month,
            offtake=60.0,
            reported_at=REPORTED_AT - timedelta(microseconds=month % 2),
        )
        for month in (82, 83, 84, 86, 87)
    ]
    return numbered(reports, first=-20)


def make_upload_line(**overrides: str) -> str:
    """Build a CSV line from a valid report, overriding the given fields with raw strings."""
    valid_report = make_report(month=81, commodity="Dal")
    return ",".join(
        overrides.get(name, str(valid_report[name])) for name in REPORT_FIELDS
    )


def make_edge_case_uploads() -> list[tuple]:
    numbers = [
        "",
        " ",
        "NA",
        "nan",
        "inf",
        "1e999",
        "0x10",
        "12d",
        "12 t",
        '"1,204.5"',
        "١٢",
        ".",
        "--1",
        "1e",
    ]
    numbers += [".5", "5.", "-1e1", "+7", f" 7{NBSP}", '"8"', "0", "90"]
    lines = [
        ",".join(REPORT_FIELDS),
        " state ," + ",".join(list(REPORT_FIELDS)[1:]),
        "state,district",
    ]
    lines += [
        None,
        "",
        f" \t{NBSP}",
        "," * 13,
        make_upload_line() + ",",
        make_upload_line()[:30],
        make_upload_line() + "\r",
    ]
    lines += [
        make_upload_line().replace(",", ";"),
        make_upload_line(district='"' + 'long ""note"", ' * 3000 + '"'),
    ]
    lines += [
        make_upload_line(offtake=number, district=f"VEL_D{i:02d}")
        for i, number in enumerate(numbers, start=2)
    ]
    lines += [
        make_upload_line(month=month)
        for month in ("12.0", "12.5", "0", "181", "1e2", "1e30", "x")
    ]
    lines += [
        make_upload_line(year=year, month="3")
        for year in ("2019.0", "0", "10000", "1e30", "x")
    ]
    lines += [
        make_upload_line(is_fraud=label, fraud_type=" ", month="4")
        for label in ("1.0", "2", "", "-0")
    ]
    lines += [
        make_upload_line(hh_count=count, month="5") for count in ("0", "2500.5", "1e12")
    ]
    lines += [
        make_upload_line(state=state)
        for state in (
            '"Orrith, ""Upper"""',
            '"Open',
            'Mid"dle',
            '"Closed"x',
            ' "Spaced"',
            '""',
            " Kālvēra ",
            '"a\nb"',
        )
    ]
    lines += [
        make_upload_line(district="", commodity=""),
        make_upload_line(commodity=" "),
        make_upload_line(state="", rainfall=""),
    ]
    rows = [
        (1, line_no, REPORTED_AT + timedelta(days=9), line)
        for line_no, line in enumerate(lines, start=1)
    ]
    # Corrections to an existing report key: stale, tied with its timestamp, and tied but with a higher file ID.
    rows += [
        (2, 1, REPORTED_AT - timedelta(seconds=1), make_upload_line(offtake="1")),
        (3, 1, REPORTED_AT, make_upload_line(offtake="2")),
        (4, 1, REPORTED_AT, make_upload_line(offtake="3")),
        (4, 2, REPORTED_AT, make_upload_line(offtake="4")),
        (
            -5,
            1,
            datetime(2019, 1, 1),
            make_upload_line(month="66", commodity="Rice", offtake="5"),
        ),
    ]
    return rows + rows[::4]


def make_edge_case_returns() -> list[tuple]:
    def make_header(*years: str) -> list[str]:
        return [
            f"{year} - {measure}"
            for year in years
            for measure in ("Allocation", "Offtake")
        ]

    files = {
        10: [
            [
                "Sl. No.",
                " States/UTs ",
                *make_header("2018-19", "2019-20"),
                "2019-20 - % of Offtake",
                None,
                "States (old)",
            ],
            ["1", "Velmara Plains", "100", "90", " 120.5 ", "1.1e2", "91"],
            ["2", "Velmara Hills", "NA", "40", "60", "66"],
            ["3", "Velmara Hills", "50", "45", "61", "67"],
            ["4", "Kālvēra", "0", "0", "-1", "5"],
            ["5", "Ketotala", "7", "7", "7", "7"],
            ["6", "ßa", "3", "2"],
            ["7", "NA", "1", "1", "1", "1"],
            ["8", "", "1", "1", "1", "1"],
            ["9", " ", "1", "1", "1", "1"],
            ["10", None, "1", "1", "1", "1"],
            [],
            ["", "Total", "1", "2", "3", "4"],
            ["", " GRAND TOTAL ", "161", None, "250", "x"],
        ],
        4: [make_header("2017-18"), ["5", "6"]],
        11: [
            [
                *make_header("2021-22 (Upto June)", "2019-20", "2018-19"),
                "States",
                "2017-18 Allocation",
                "States 2016-17",
            ],
            ["9", "8", "120.51", "110.02", "100", "90", " velmara plains"],
            ["99", "88", "121", "1,204.5", "100", "90", "Velmara Plains"],
            ["9", "8", "5", "4", "3", "2", "KĀLVĒRA", "17"],
        ],
        12: [
            [
                "States",
                *make_header("2019-20", "2018-19"),
                "Offtake against Allocation 12020-213",
                "Offtake",
            ]
        ],
    }
    rows = [
        (file_id, line_no, cells)
        for file_id, lines in files.items()
        for line_no, cells in enumerate(lines, start=1)
    ]
    return [*rows, (13, 2, ["A file without a header", "1", "2"])]


def make_edge_case_shapes() -> list[tuple]:
    def make_geojson(*names) -> str:
        features = [
            {"properties": {"NAME_1": name}, "geometry": {"coordinates": [[[1.5, 2]]]}}
            for name in names
        ]
        return json.dumps(
            {
                "features": [*features, {"properties": None}, {}],
                "type": "FeatureCollection",
            },
            indent=1,
        )

    documents = [
        make_geojson(
            "Velmara Plains",
            "Kālvēra",
            "Old Hills",
            None,
            12,
            " Padded",
            "Velmara Plains",
        ),
        make_geojson("VELMARA PLAIN", "Velmara Plain", "Alb", "Ala"),
        make_geojson("Velmra Plains")[:-12],
        make_geojson("NA") + " trailing",
        make_geojson("null").replace('"', "'"),
        '{"features": "none"}',
        "[]",
        "",
        None,
    ]
    return list(enumerate(documents))


def make_edge_case_tables() -> dict[str, list]:
    return {
        "monthly_panel": make_edge_case_reports(),
        "panel_uploads": make_edge_case_uploads(),
        "annual_returns": make_edge_case_returns(),
        "region_shapes": make_edge_case_shapes(),
        "district_register": [
            *[("Velmara Plains", number) for number in (1, 1, 2, 100, None)],
            *[
                (state, 1)
                for state in (
                    "Velmara Hills",
                    " Velmara Hills",
                    "Kālvēra",
                    "Ox",
                    "",
                    None,
                )
            ],
        ],
        "household_sheet": [
            (2, "Velmara Plains", "1", "1", "1", "1"),
            (4, "State", "Rural", "Urban", "Rural", "Urban"),
            (9, "Velmara Plains", "1", "1", "7", "7"),
            (5, "Velmara Plains", "10", "20", "3000", " 1000.5"),
            (6, "Velmara Hills", "10", "20", "NA", "500"),
            (7, "Velmara Hills", "10", "20", "600", "500"),
            (8, "Kālvēra", None, None, "-5", "5"),
            (10, " All", "1", "1", "1", "1"),
            (11, None, None, None, None, None),
        ],
        "state_aliases": [
            ("Velmara Hills", "Old Hills"),
            ("Old Hills", "Older Hills"),
            ("VELMARA PLAINS", "Velmara Plains"),
            ("NA", "Velmara Hills"),
        ],
    }
