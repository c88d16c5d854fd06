"""Monthly totals per state, updated incrementally for late reports and corrections.

A correction has to retract the values it replaces from the totals, which a streaming aggregation cannot do. The
``standing`` table therefore holds the current report for each series-month key, sorted by month and series. Each batch
reads only the ranges containing its keys, applies the deltas to the totals, and writes only the changed rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    when,
)

from rationlens.domain import AMOUNT_COLUMNS, REPORT_ORDER_COLUMNS, SERIES_MONTH_KEY
from rationlens.functions.numbers import all_finite, round_half_even
from rationlens.operators.dedupe import KEY_HASH, key_hash
from rationlens.operators.panel import get_latest_reports
from rationlens.operators.pruning import SORT_KEY_BOUNDS, slot_sort_key
from rationlens.sources.batch_log import BatchLog, Table
from rationlens.sources.scratch import cached, new_scratch_path
from rationlens.streaming.runner import BATCHES, StreamRun

TOTAL_KEY = ("state", "month")

CURRENT_REPORTS = Table(
    "standing",
    "state string, district string, commodity string, month int, reported_at timestamp_ntz, record_id bigint, "
    "allocation double, offtake double, sector int",
    SERIES_MONTH_KEY,
    sorted_by="sector",
    bounds=SORT_KEY_BOUNDS,
)

# Amounts are summed as decimals so that retracting a mistyped value leaves no floating-point error. The rare amounts
# that overflow the decimal type are summed separately.
TOTALS = Table(
    "totals",
    "state string, month int, slots bigint, counted_slots bigint, allocation decimal(38, 12), "
    "oversize_allocation double, offtake decimal(38, 12), oversize_offtake double",
    TOTAL_KEY,
)
_AMOUNT_TYPE = "decimal(26, 12)"


def stream_standing_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Keep each state's monthly totals up to date as late reports and corrections replace earlier values."""
    run = StreamRun(
        spark, root or new_scratch_path(spark, "totals_stream"), batches, interval
    )
    reports = run.open(
        data_dir,
        "monthly_panel",
        [*SERIES_MONTH_KEY, *REPORT_ORDER_COLUMNS, *AMOUNT_COLUMNS],
    )
    log = run.process(reports, _update_totals)
    sums = [
        round_half_even(col(name).cast("double") + col(f"oversize_{name}"), 3).alias(
            name
        )
        for name in AMOUNT_COLUMNS
    ]
    return log.read(TOTALS).select(*TOTAL_KEY, "slots", "counted_slots", *sums)


def _update_totals(reports: DataFrame, log: BatchLog) -> None:
    latest = get_latest_reports(
        reports, AMOUNT_COLUMNS, key_hash(SERIES_MONTH_KEY)
    ).withColumn("sector", slot_sort_key())
    with cached(latest) as incoming, cached(
        _get_report_changes(incoming, log)
    ) as changes:
        deltas = _entries(changes)
        existing_totals = log.read(TOTALS).withColumn("changed", lit(False))
        sums = [
            F.sum(name).alias(name) for name in deltas.columns if name not in TOTAL_KEY
        ]
        updated_totals = (
            existing_totals.unionByName(deltas.withColumn("changed", lit(True)))
            .groupBy(*TOTAL_KEY)
            .agg(*sums, bool_or("changed").alias("changed"))
            .where("changed")
            .drop("changed")
        )
        log.commit({CURRENT_REPORTS: changes.drop("replaced"), TOTALS: updated_totals})


def _get_report_changes(incoming: DataFrame, log: BatchLog) -> DataFrame:
    """Return the incoming reports that become current for their key, each with the report it ``replaced``, if any."""
    previous = log.look_up(CURRENT_REPORTS, incoming, SERIES_MONTH_KEY, exact=False)
    # The incoming reports are already partitioned and sorted by these columns, so the join does not shuffle them.
    join_keys = [KEY_HASH, *SERIES_MONTH_KEY]
    joined = incoming.join(
        previous.select(*join_keys, _version_struct().alias("replaced")),
        join_keys,
        "left",
    ).drop(KEY_HASH)
    return joined.where(
        col("replaced").isNull() | (_version_struct() > col("replaced"))
    )


def _version_struct() -> Column:
    return struct(*REPORT_ORDER_COLUMNS, *AMOUNT_COLUMNS)


def _entries(changes: DataFrame) -> DataFrame:
    """Return signed deltas for the totals: an addition per new report and a retraction per replaced report."""
    versions = changes.select(
        *TOTAL_KEY,
        posexplode(array(_version_struct(), "replaced")).alias("position", "version"),
    )
    sign = 1 - 2 * col("position")
    is_finite = all_finite(AMOUNT_COLUMNS)
    columns = {
        "slots": sign.cast("long"),
        "counted_slots": when(is_finite, sign).otherwise(0).cast("long"),
    }
    for name in AMOUNT_COLUMNS:
        amount = when(is_finite, sign * col(name)).otherwise(0.0)
        decimal_amount = amount.try_cast(_AMOUNT_TYPE)
        columns[name] = coalesce(decimal_amount, lit(0).cast(_AMOUNT_TYPE))
        columns[f"oversize_{name}"] = when(decimal_amount.isNull(), amount).otherwise(
            0.0
        )
    flattened = versions.where("version IS NOT NULL").select(
        *TOTAL_KEY, "position", "version.*"
    )
    return flattened.select(
        *TOTAL_KEY, *[column.alias(name) for name, column in columns.items()]
    )
