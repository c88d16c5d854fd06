"""Merge uploaded lines with filed reports by series-month key.

Both sources are converted to versioned records with the same schema, and the latest version per key is kept. The
merge is order-independent and idempotent, so uploads can be batched arbitrarily and safely replayed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from rationlens.domain import SERIES_MONTH_KEY
from rationlens.operators.dedupe import last_per_key
from rationlens.operators.panel import get_latest_reports
from rationlens.operators.uploads import LINE_KEY, get_accepted_lines
from rationlens.sources.tables import REPORT_FIELDS

# On a timestamp tie, an upload takes precedence over a filed report, whose file_id is null.
VERSION_ORDER = ("as_of", *LINE_KEY)


def get_latest_filed_versions(reports: DataFrame) -> DataFrame:
    """Return the latest report for each series-month, with all its fields and ``outcome`` set to 'kept'."""
    latest_reports = get_latest_reports(
        reports, [name for name in REPORT_FIELDS if name not in SERIES_MONTH_KEY]
    )
    return latest_reports.withColumnRenamed("reported_at", "as_of").withColumns(
        {
            "hh_count": col("hh_count").cast("double"),
            "file_id": lit(None).cast("long"),
            "line_no": lit(None).cast("int"),
            "outcome": lit("kept"),
        }
    )


def get_latest_uploaded_versions(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest accepted line for each series-month."""
    accepted_lines = get_accepted_lines(parsed_lines, "uploaded_at").withColumnRenamed(
        "uploaded_at", "as_of"
    )
    return last_per_key(accepted_lines, SERIES_MONTH_KEY, VERSION_ORDER).withColumn(
        "record_id", lit(None).cast("long")
    )


def select_upserts(
    stored_df: DataFrame, uploaded_df: DataFrame, keys: Sequence[str] = SERIES_MONTH_KEY
) -> DataFrame:
    """Return the uploaded rows that have no match on ``keys`` in ``stored_df`` or are newer than their match.

    ``outcome`` is 'updated' if a report was ever filed for the key, and 'inserted' otherwise.
    """
    version = struct(*VERSION_ORDER)
    stored_versions = stored_df.select(
        *keys, version.alias("rival"), (col("outcome") != "inserted").alias("was_filed")
    )
    upserts = uploaded_df.join(stored_versions, list(keys), "left").where(
        col("rival").isNull() | (version > col("rival"))
    )
    outcome = when(col("was_filed"), "updated").otherwise("inserted")
    return upserts.withColumn("outcome", outcome).select(stored_df.columns)
