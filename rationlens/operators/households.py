"""Parse per-state household counts from a spreadsheet by column position."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rationlens.functions.numbers import to_number
from rationlens.operators.dedupe import first_per_key

# The sheet starts with three preamble rows and a header. The state column comes first, followed by these counts.
HEADER_ROW = 4
COUNT_COLUMNS = ("sample_rural", "sample_urban", "est_rural", "est_urban")

# Fallback household count for states missing from the sheet.
DEFAULT_HOUSEHOLDS = 50_000.0


def parse_household_counts(sheet: DataFrame) -> DataFrame:
    """Return the first row for each state with named columns and ``hh_total``, the rural plus urban estimate."""
    count_exprs = [
        to_number(f"c{position}").alias(name)
        for position, name in enumerate(COUNT_COLUMNS, start=2)
    ]
    parsed_df = sheet.where(col("row_no") > HEADER_ROW).select(
        "row_no", col("c1").alias("state"), *count_exprs
    )
    deduplicated_df = first_per_key(
        parsed_df.where("state IS NOT NULL"), ["state"], ["row_no"]
    ).drop("row_no")
    return deduplicated_df.withColumn("hh_total", col("est_rural") + col("est_urban"))


def with_households(state_totals: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add each state's ``hh_total`` and a ``defaulted`` flag indicating whether the fallback count was used."""
    joined_df = state_totals.join(
        parse_household_counts(sheet).select("state", "hh_total"), "state", "left"
    )
    return joined_df.withColumns(
        {
            "hh_total": coalesce("hh_total", lit(DEFAULT_HOUSEHOLDS)),
            "defaulted": col("hh_total").isNull(),
        }
    )
