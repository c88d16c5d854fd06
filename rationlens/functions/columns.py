"""Helpers for referencing and adding columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without duplicating expensive expressions in downstream steps.

    Spark substitutes a column's definition into every filter that references it. A filter on a score derived from
    distances, which are derived from ratios, then repeats each ratio dozens of times and generates a method too
    large for the JVM to compile. Passing the new columns through a one-element ``inline`` acts as an optimization
    barrier: downstream operators see plain attributes, and codegen starts a new method. It adds no rows and no
    shuffle, and filters on the other columns are still pushed down to the scan.
    """
    quoted_names = ", ".join(f"`{name}`" for name in columns)
    return df.withColumns(dict(columns)).selectExpr(
        f"* EXCEPT ({quoted_names})", f"inline(array(struct({quoted_names})))"
    )
