"""Reading the states' yearly returns: wide files with one line per state, each file in a layout of its own.

The layouts are worked out from the header lines as data and joined to the other lines, so any number of files is
read in the same few stages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
)

from rationlens.domain import AMOUNT_COLUMNS
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import round_half_even, to_number
from rationlens.functions.text import trimmed
from rationlens.operators.dedupe import first_per_key
from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import materialize

# The words by which headers are recognised, and a fiscal label such as 2019-20.
STATE_KEYWORD = "States"
ALLOCATION_KEYWORD = "Allocation"
OFFTAKE_KEYWORD = "Offtake"
PARTIAL_YEAR_PATTERN = "(?i)upto"
FISCAL_YEAR_PATTERN = "([0-9]{4})-[0-9]{2}"

# The fiscal years from which a panel may be built.
BASE_YEARS = (2017, 2018, 2019)

# Where returns disagree, the earlier file wins, then the earlier line.
PRECEDENCE = ("file_id", "line_no")


def parse_header_columns(returns: DataFrame) -> DataFrame:
    """One row per header cell with its ``role`` and ``year``; ``kept`` marks the leftmost of each role and year."""
    headers = returns.where("line_no = 1").repartition("file_id")
    cells = headers.select("file_id", posexplode("cells").alias("position", "cell"))
    cell = col("cell")
    measure = when(cell.contains(OFFTAKE_KEYWORD), "offtake").when(
        cell.contains(ALLOCATION_KEYWORD), "allocation"
    )
    dated_measure = when(cell.rlike(FISCAL_YEAR_PATTERN), measure)
    described = cells.select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        trimmed(cell).alias("header"),
        coalesce(
            dated_measure,
            when(cell.contains(STATE_KEYWORD), "state").otherwise("other"),
        ).alias("role"),
        when(
            dated_measure.isNotNull(),
            regexp_extract(cell, FISCAL_YEAR_PATTERN, 1).cast("int"),
        ).alias("year"),
    )
    leftmost = F.min("column_no").over(Window.partitionBy("file_id", "role", "year"))
    return described.withColumn(
        "kept", (col("role") != "other") & (col("column_no") == leftmost)
    )


def infer_file_layouts(returns: DataFrame) -> DataFrame:
    """One row per file that has a ``state_column``, with its figure ``columns`` and the same paired into ``years``."""
    is_state = col("role") == "state"
    figure_column = struct(
        "year",
        col("role").alias("measure"),
        "column_no",
        col("header").rlike(PARTIAL_YEAR_PATTERN).alias("unfinished"),
    )
    layouts = (
        parse_header_columns(returns)
        .where("kept")
        .groupBy("file_id")
        .agg(
            F.min(when(is_state, col("column_no"))).alias("state_column"),
            collect_list(when(~is_state, figure_column)).alias("columns"),
        )
        .where("state_column IS NOT NULL")
    )

    def column_no(year: Column, measure: str) -> Column:
        matching = F.filter(
            "columns",
            lambda column: (column.year == year) & (column.measure == measure),
        )
        return get(matching, 0).column_no.alias(f"{measure}_column")

    years = transform(
        array_distinct("columns.year"),
        lambda year: struct(
            year.alias("year"),
            *[column_no(year, measure) for measure in AMOUNT_COLUMNS],
        ),
    )
    return materialize(layouts.withColumn("years", years), "return_layouts")


def long_returns(returns: DataFrame) -> DataFrame:
    """One row per data line and fiscal year of its file. A figure is 0 without a column and null without a number."""
    lines = _get_data_lines(returns, infer_file_layouts(returns).drop("columns"))
    return _explode_years(lines).select(*PRECEDENCE, "year", "state", *AMOUNT_COLUMNS)


def get_first_return_per_state_year(returns: DataFrame) -> DataFrame:
    """For every state and year, the first line with positive figures, and the number of such ``reports``."""
    reporting = long_returns(returns).where(_has_positive_amounts())
    first = first_per_key(
        reporting, ["state", "year"], PRECEDENCE, count("*").alias("reports")
    )
    return first.select("state", "year", *AMOUNT_COLUMNS, "file_id", "reports")


def get_common_state_years(
    returns: DataFrame, years: Sequence[int] = BASE_YEARS
) -> DataFrame:
    """The positive figures on each state's first line, for those ``years`` that every file reports in full."""
    layouts = infer_file_layouts(returns).drop("columns")
    complete = F.filter(
        "years",
        lambda entry: entry.allocation_column.isNotNull()
        & entry.offtake_column.isNotNull(),
    )
    everywhere = layouts.agg(
        *[bool_and(array_contains(complete.year, year)) for year in years]
    ).first()
    common = [year for year, shared in zip(years, everywhere, strict=True) if shared]
    lines = _get_data_lines(returns, layouts).select(
        "state", *PRECEDENCE, "cells", "years"
    )
    figures = _explode_years(first_per_key(lines, ["state"], PRECEDENCE))
    return figures.where(col("year").isin(common) & _has_positive_amounts()).select(
        "state", "year", *AMOUNT_COLUMNS
    )


def find_conflicting_values(returns: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """The figures of finished years that differ by more than the tolerance, ignoring a state's case and padding."""
    figures = _explode_columns(
        _get_data_lines(returns, infer_file_layouts(returns).drop("years"))
    )
    keys = ["state_key", "year", "measure"]
    per_file = (
        figures.where("figure IS NOT NULL AND NOT unfinished")
        .withColumn("state_key", lower(trimmed("state")))
        .groupBy(*keys, "file_id")
        .agg(
            count("*").alias("figures"),
            F.min("figure").alias("lowest"),
            F.max("figure").alias("highest"),
            min_by("figure", "line_no").alias("first_figure"),
        )
    )
    compared = per_file.groupBy(*keys).agg(
        F.sum("figures").alias("figures"),
        count("*").alias("files"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        min_by("first_figure", "file_id").alias("first_figure"),
    )
    return compared.where(
        round_half_even(col("highest") - col("lowest"), 3) > tolerance
    )


def reconcile_column_totals(returns: DataFrame) -> DataFrame:
    """For each figure column, the sum of its state lines against the figure ``stated`` on its last total line."""
    label = when(col("line_no") > 1, trimmed("state"))
    is_total = label.rlike(r"(?i)\A(grand )?total\z")
    # The header line is neither kind. It stays so that a file with nothing below its header still gets its rows.
    lines = _join_layouts(
        returns, infer_file_layouts(returns).drop("years")
    ).withColumns(
        {"on_total_line": is_total, "on_state_line": (label != "") & ~is_total}
    )
    on_state_line = col("on_state_line")
    figure = col("figure")
    sums = (
        _explode_columns(lines)
        .groupBy("file_id", "year", "measure")
        .agg(
            coalesce(F.sum(when(on_state_line, figure)), lit(0.0)).alias("line_sum"),
            count_if(on_state_line & figure.isNull()).alias("missing"),
            max_by(figure, when(col("on_total_line"), col("line_no"))).alias("stated"),
        )
    )
    return sums.withColumn(
        "difference", round_half_even(col("stated") - col("line_sum"), 3)
    )


def _cell(column_no: str) -> Column:
    return get("cells", col(column_no) - 1)


def _join_layouts(returns: DataFrame, layouts: DataFrame) -> DataFrame:
    return join_lookup(returns, layouts, ["file_id"]).withColumn(
        "state", _cell("state_column")
    )


def _get_data_lines(returns: DataFrame, layouts: DataFrame) -> DataFrame:
    """The lines below the header that name a state and are no total."""
    state = col("state")
    return _join_layouts(returns.where("line_no > 1"), layouts).where(
        ~state.isin("", "NA") & ~state.rlike("(?i)total")
    )


def _explode_years(lines: DataFrame) -> DataFrame:
    figures = {
        measure: when(col(f"{measure}_column").isNull(), 0.0).otherwise(
            to_number(_cell(f"{measure}_column"))
        )
        for measure in AMOUNT_COLUMNS
    }
    return with_computed_columns(lines.select("*", inline("years")), figures)


def _explode_columns(lines: DataFrame) -> DataFrame:
    return with_computed_columns(
        lines.select("*", inline("columns")), {"figure": to_number(_cell("column_no"))}
    )


def _has_positive_amounts() -> Column:
    return (col("allocation") > 0) & (col("offtake") > 0)
