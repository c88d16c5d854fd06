"""Column expressions for numeric values that may be null, non-finite or stored as strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, nanvl, rint, when

from rationlens.functions.columns import ColumnOrName, as_column
from rationlens.functions.text import WHITESPACE_CHARS, trimmed

INFINITY = float("inf")

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_DECIMAL_PATTERN = (
    rf"\A[{WHITESPACE_CHARS}]*+{_DECIMAL_PATTERN}[{WHITESPACE_CHARS}]*+\z"
)
_PADDED_NON_FINITE_PATTERN = (
    rf"(?i)\A[{WHITESPACE_CHARS}]*+(?:nan|[+-]?inf(?:inity)?)[{WHITESPACE_CHARS}]*+\z"
)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite, propagating null. Spark orders NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < INFINITY


def all_finite(columns: Iterable[str]) -> Column:
    """Check that all columns are finite, using range predicates that can be pushed down to a Parquet scan."""
    return expr(
        " AND ".join(
            f"`{name}` > double('-inf') AND `{name}` < double('inf')"
            for name in columns
        )
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(value).cast("double")
    # Infinity times 0 is NaN. Spark evaluates the value once in this form, but twice in a conditional expression.
    return nanvl(value + value * 0, lit(None))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale the double, round to the nearest integer with ties to even, then scale back."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, or null. Stricter than a cast, which accepts ``nan`` and ``12d``."""
    return finite_or_null(
        when(as_column(text).rlike(_PADDED_DECIMAL_PATTERN), trimmed(text))
    )


def to_double(text: ColumnOrName) -> Column:
    """Parse like ``to_number``, but also accept ``nan`` and optionally signed ``inf``/``infinity``, ignoring case."""
    text = as_column(text)
    return coalesce(
        to_number(text),
        when(text.rlike(_PADDED_NON_FINITE_PATTERN), trimmed(text).try_cast("double")),
    )


def to_bounded_int(value: ColumnOrName, min_value: int, max_value: int) -> Column:
    """Cast to int if the value is a whole number within the inclusive bounds; otherwise return null."""
    value = as_column(value)
    return when(
        value.between(min_value, max_value) & (value == rint(value)), value.cast("int")
    )


def double_literal(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"{float(value)!r}D" if abs(value) < INFINITY else f"double('{value}')"


def null_to_nan(sql: str) -> Column:
    """Cast a SQL expression to double and replace null with NaN, so the generated code needs no null checks."""
    return expr(f"coalesce(double({sql}), double('NaN'))")


def squared_distance(left: Sequence[str], right: Sequence[str | float]) -> Column:
    """Compute the squared Euclidean distance between two points whose coordinates are SQL expressions or numbers."""
    diffs = [
        f"({a} - {b if isinstance(b, str) else double_literal(b)})"
        for a, b in zip(left, right, strict=True)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def count_below(thresholds: Sequence[float], column: str) -> Column:
    """Count the thresholds strictly below the column's value by binary search. They must be sorted ascending."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"`{column}` > {double_literal(thresholds[mid])}"
        return f"if({condition}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return expr(build_search_sql(0, len(thresholds)))
