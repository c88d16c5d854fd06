import csv
import io
from math import inf, nan

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from rationlens.functions.calendar import year_from_month, first_month, month_of_year
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.csv_line import split_raw_fields, unquoted
from rationlens.functions.numbers import (
    count_below,
    double_literal,
    finite_or_null,
    round_half_even,
    to_number,
)
from rationlens.functions.text import district_code, trimmed
from rationlens.operators.panel import with_derived_columns
from rationlens.sources.tables import create_small_df
from tests.building import make_panel_df, make_report

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, data_type, values):
    """Evaluate ``expression`` over a column ``x`` holding ``values`` and return the results as a list."""
    return [
        value
        for (value,) in create_small_df(spark, [[x] for x in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_to_number_parses_only_finite_decimals(spark):
    valid_cases = {
        "7": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1e3": -1000.0,
        "+2E-1": 0.2,
        "\N{NO-BREAK SPACE}8\t": 8.0,
    }
    invalid_inputs = [
        None,
        "",
        "NA",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1,204.5",
        "12 t",
        "12d",
        "0x1p3",
        ".",
        "1 2",
        "\v1",
    ]
    assert evaluate(spark, to_number("x"), "string", valid_cases) == list(
        valid_cases.values()
    )
    assert evaluate(spark, to_number("x"), "string", invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_finite_or_null_preserves_only_finite_values(spark):
    finite_values = [-0.0, 0.0, 5e-324, -1.7e308]
    actual = evaluate(
        spark, finite_or_null("x"), "double", [*finite_values, nan, inf, -inf, None]
    )
    assert list(map(repr, actual)) == list(
        map(repr, [*finite_values, None, None, None, None])
    )


@few_examples
@given(st.lists(st.floats(-1e12, 1e12), min_size=20))
def test_round_half_even_matches_numpy(spark, values):
    values = [*values, 0.125, 0.135, -0.125, 2.675]
    assert (
        evaluate(spark, round_half_even("x", 2), "double", values)
        == np.round(values, 2).tolist()
    )


@few_examples
@given(st.lists(st.floats(allow_nan=False), min_size=10, max_size=30))
def test_double_literal_round_trips_through_sql(spark, values):
    assert (
        list(spark.sql(f"SELECT {', '.join(map(double_literal, values))}").first())
        == values
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('a, "\né', max_size=5), min_size=2, max_size=5), min_size=20
    )
)
def test_csv_fields_round_trip(spark, rows):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(
            spark,
            transform(split_raw_fields("x"), unquoted),
            "string",
            map(to_csv_line, rows),
        )
        == rows
    )


def test_split_raw_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic malformed CSV lines.
    assert (
        evaluate(
            spark,
            split_raw_fields("x"),
            "string",
            ['"open,b', 'a"b,c', '"a"b,c', ' "a",b'],
        )
        == [None] * 4
    )


def test_count_below_is_strict_and_counts_duplicate_cut_points(spark):
    values = [0.0, 1.0, 1.5, 2.0, 2.5, 9.0]
    assert evaluate(
        spark, count_below([1.0, 2.0, 2.0, 3.0], "x"), "double", values
    ) == [0, 0, 1, 1, 3, 4]


def test_calendar_handles_negative_and_large_month_indexes(spark):
    months = [-12, 0, 1, 12, 13, 180, first_month(2029), 2**31 - 1, -(2**31)]
    assert evaluate(spark, year_from_month("x"), "int", months) == [
        2019 + (month - 1) // 12 for month in months
    ]
    assert evaluate(spark, month_of_year("x"), "int", [0, 1, 12, 13]) == [12, 1, 12, 1]


def test_district_code_zero_pads_number_without_truncating(spark):
    codes = evaluate(spark, district_code(lit("Kālvēra"), "x"), "bigint", [7, 42, 100])
    assert codes == ["KĀL_D07", "KĀL_D42", "KĀL_D100"]


def test_trimming_preserves_inner_whitespace_and_em_space(spark):
    texts = ["\r\n a b\t\N{NO-BREAK SPACE}", "\N{EM SPACE}a", " ", None]
    assert evaluate(spark, trimmed("x"), "string", texts) == [
        "a b",
        "\N{EM SPACE}a",
        "",
        None,
    ]


def test_ratios_are_null_when_not_computable(spark):
    cases = [
        (
            make_report(allocation=8.0, offtake=10.0, hh_count=3),
            (-25.0, 125.0, 3333.3333, 1),
        ),
        (make_report(allocation=0.0), (None, None, 4.5, 1)),
        (make_report(allocation=inf), (None, None, 4.5, 0)),
        (make_report(offtake=nan), (None, None, None, 0)),
        (make_report(offtake=inf), (None, None, None, 1)),
        (make_report(hh_count=0), (10.0, 90.0, None, 0)),
        (make_report(offtake=1e308, hh_count=1), (None, None, None, 1)),
    ]
    derived_df = with_derived_columns(
        make_panel_df(spark, [report for report, _ in cases])
    )
    actual = derived_df.select(
        "leakage_pct", "offtake_pct", "per_hh_offtake", "over_withdrawal"
    ).collect()
    assert list(map(tuple, actual)) == [expected for _, expected in cases]


def test_computed_columns_overwrite_existing_columns(spark):
    df = with_computed_columns(
        create_small_df(spark, [(1, 2)], "a int, b int"),
        {"a": col("a") + col("b"), "c": col("a")},
    )
    assert df.first().asDict() == {"a": 3, "b": 2, "c": 1}
