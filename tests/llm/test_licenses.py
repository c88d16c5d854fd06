import pyarrow as pa
import pytest

from rationlens.llm.licenses import fit_license_scanner, scan_licenses
from rationlens.llm.queries import document_licenses
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic license notices and hard negatives, in sentences that the scanner was not trained on.
UNSEEN_LICENSE_CASES = {
    "Everything in this folder comes with the MIT license, see COPYING.": ["MIT"],
    "# Licensed to you under the Apache License, Version 2.0 (the 'License');": [
        "Apache"
    ],
    "This program is free software, covered by the GNU General\npublic License, either version 3 or later.": [
        "GPL"
    ],
    "You should have received a copy of the GNU Lesser General Public License with it.": [
        "LGPL"
    ],
    "Our server falls under the GNU Affero General Public License.": ["AGPL"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Photo: A. Person, CC BY-SA 3.0": ["CC-BY-SA"],
    "Shared as CC BY-NC-ND 4.0 by the museum.": ["CC-BY-NC"],
    "Text is available under the Creative Commons Attribution 4.0 International licence.": [
        "CC-BY"
    ],
    "© 2020 Some Company. ALL RIGHTS RESERVED.": ["proprietary"],
    "This work is licensed under the Quuxly Public License, version 9.": ["unknown"],
    "Released under the Frobnitz Community License.": ["unknown"],
    "She studied at MIT and has a license to fly.": [],
    "The general public reserved all the seats.": [],
    "Apache is the name of several peoples and of a web server.": [],
}
# Synthetic lines containing multiple license notices.
MULTI_LICENSE_CASES = {
    "Released under the MIT License or the GNU General Public License": ["GPL", "MIT"],
    "All rights reserved. Licensed under the Apache License": ["Apache", "proprietary"],
    "Licensed under the Mozilla Public License, the GNU GPL or the GNU LGPL.": [
        "GPL",
        "LGPL",
        "MPL",
    ],
    "Released under the GNU Lesser General Public License or the BSD License.": [
        "BSD",
        "LGPL",
    ],
    "Code: MIT License. Photos: CC BY-NC-SA 4.0.": ["CC-BY-NC", "MIT"],
    "Text under CC BY 4.0, photos under CC BY-SA 3.0.": ["CC-BY", "CC-BY-SA"],
    "Licensed under the Eclipse Public License or the Apache License.": [
        "Apache",
        "unknown",
    ],
}


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_license_scanner(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "line", "draw")
    )


@pytest.mark.parametrize("text", UNSEEN_LICENSE_CASES)
def test_classifies_unseen_wording(scanner, text):
    assert scanner.scan(pa.array([text]))[1] == [UNSEEN_LICENSE_CASES[text]]


@pytest.mark.parametrize("text", MULTI_LICENSE_CASES)
def test_reports_every_license_family_in_paragraph(scanner, text):
    _, licenses, (findings,) = scanner.scan(pa.array([text]))
    assert licenses == [MULTI_LICENSE_CASES[text]]
    assert [(finding["paragraph"], finding["family"]) for finding in findings] == [
        (0, family) for family in MULTI_LICENSE_CASES[text]
    ]


def test_handles_edge_case_rows_and_notices_in_long_text(spark, scanner):
    long_text = (
        "Plain words.\n" * 50_000
        + "Released under the MIT License.\r\n\r\nAll rights reserved.\nThe end.\n"
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, (20, long_text), (21, None)]),
        "licenses",
        "findings",
    )
    *edge_case_rows, long_text_row, null_text_row = scan_licenses(
        docs_df, scanner
    ).collect()
    assert [(row.doc_id, row.licenses, row.findings) for row in edge_case_rows] == [
        (doc_id, [], []) for doc_id, _ in EDGE_CASE_DOCS
    ]
    assert [
        row.n_paragraphs for row in (*edge_case_rows[:4], long_text_row, null_text_row)
    ] == [0, 0, 0, 1, 50_003, 0]
    assert [finding[:2] for finding in long_text_row.findings] == [
        (50_000, "MIT"),
        (50_001, "proprietary"),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert scan_licenses(docs_df, fit_license_scanner(docs_df)).collect() == []


def test_detects_all_sample_licenses_without_false_positives(spark, medium_data):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    expected = {
        doc["doc_id"]: [
            family for family, phrase in phrases.items() if phrase in doc["text"]
        ]
        for doc in read_sample_rows(medium_data, "documents")
    }
    assert (
        dict(
            document_licenses(spark, medium_data).select("doc_id", "licenses").collect()
        )
        == expected
    )
