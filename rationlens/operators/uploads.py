"""Validate uploaded CSV lines. Each line is parsed independently, so an invalid line never affects the others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, get, when

from rationlens.domain import MEASURE_COLUMNS, LAST_MONTH
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.csv_line import split_raw_fields, unquoted
from rationlens.functions.numbers import to_number, to_bounded_int
from rationlens.functions.text import WHITESPACE_CHARS, trimmed
from rationlens.sources.tables import REPORT_FIELDS

LINE_KEY = ("file_id", "line_no")
STATUSES = ("accepted", "blank", "malformed", "header", "bad_number", "bad_key")
REJECTED_STATUSES = ("malformed", "bad_number", "bad_key")


def deduplicate_lines(uploads: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines. Repeat deliveries of a line are identical in every column."""
    return uploads.distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed report fields, a validation ``status``, and the ``field_name`` of the first bad number or key.

    Only rejected lines keep their ``line_text``.
    """
    split_lines = with_computed_columns(
        lines, {"_fields": split_raw_fields("line_text")}
    )
    raw_fields = {
        name: unquoted(get("_fields", position))
        for position, name in enumerate(REPORT_FIELDS)
    }
    typed_fields = {
        name: trimmed(name) if dtype == "string" else to_number(name)
        for name, dtype in REPORT_FIELDS.items()
    }
    parsed = with_computed_columns(
        with_computed_columns(split_lines, raw_fields), typed_fields
    )

    month = to_bounded_int("month", 1, LAST_MONTH)
    bad_number_field = _first_failed_check(
        {name: col(name).isNull() for name in ("month", *MEASURE_COLUMNS)}
    )
    bad_key_field = _first_failed_check(
        {
            "state": col("state") == "",
            "district": col("district") == "",
            "month": month.isNull(),
            "commodity": col("commodity") == "",
        }
    )
    status = (
        when(
            col("line_text").isNull()
            | ~col("line_text").rlike(f"[^{WHITESPACE_CHARS}]"),
            "blank",
        )
        .when(~array_size("_fields").eqNullSafe(len(REPORT_FIELDS)), "malformed")
        .when(col("state") == "state", "header")
        .when(bad_number_field.isNotNull(), "bad_number")
        .when(bad_key_field.isNotNull(), "bad_key")
        .otherwise("accepted")
    )
    output_exprs = {
        "line_text": when(col("status").isin(*REJECTED_STATUSES), col("line_text")),
        "field_name": when(
            col("status").isin("bad_number", "bad_key"),
            coalesce(bad_number_field, bad_key_field),
        ),
        "year": to_bounded_int("year", 1, 9999),
        "month": month,
        "fraud_type": when(col("fraud_type") != "", col("fraud_type")),
        "is_fraud": to_bounded_int("is_fraud", 0, 1),
    }
    return (
        with_computed_columns(parsed, {"status": status})
        .withColumns(output_exprs)
        .drop("_fields")
    )


def get_accepted_lines(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the reports from the lines accepted by ``parse_lines``."""
    return parsed.where("status = 'accepted'").select(
        *LINE_KEY, *extra_cols, *REPORT_FIELDS
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_lines`` for the sender to fix. Blank lines and headers are not errors."""
    return parsed.where(col("status").isin(*REJECTED_STATUSES)).select(
        *LINE_KEY, "status", "field_name", "line_text"
    )


def count_lines_by_status(statuses: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by status."""
    counts = [count_if(col("status") == status).alias(status) for status in STATUSES]
    return statuses.groupBy("file_id").agg(count("*").alias("line_count"), *counts)


def _first_failed_check(checks: dict[str, Column]) -> Column:
    return coalesce(*[when(failed, name) for name, failed in checks.items()])
