"""Jobs that ingest, merge and score uploaded panel files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rationlens.domain import AMOUNT_COLUMNS, SERIES_MONTH_KEY
from rationlens.models.store import load_forecaster
from rationlens.models.threshold import get_or_create_detector
from rationlens.operators import merging
from rationlens.operators.dedupe import KEY_HASH, key_hash
from rationlens.operators.flagging import flag_above_threshold
from rationlens.operators.joins import join_lookup
from rationlens.operators.panel import get_usable_reports
from rationlens.operators.partitioning import (
    repartition_join_if_needed,
    repartition_scan_if_needed,
)
from rationlens.operators.pruning import (
    SORT_KEY_BOUNDS,
    build_range_filter,
    slot_sort_key,
)
from rationlens.operators.uploads import (
    LINE_KEY,
    get_accepted_lines,
    deduplicate_lines,
    parse_lines,
    get_rejected_lines,
)
from rationlens.plans.inputs import load_usable_reports
from rationlens.plans.scoring import RESULT_COLUMNS
from rationlens.session import run_concurrently
from rationlens.sources.batch_log import BatchLog, Table
from rationlens.sources.scratch import (
    cached,
    materialize,
    materialize_with_count,
    new_scratch_path,
)
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import read_panel, read_table

MERGED_LINES = Table("merged_lines", "file_id bigint, line_no int")
SCORED_FILES = Table("scored_files", "file_id bigint, arrived_at timestamp_ntz")
SCORED_LINES = Table(
    "results",
    "file_id bigint, line_no int, state string, district string, month int, cluster int, prediction double, "
    "anomaly_score double, is_anomaly int",
)


def ingest_panel_uploads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write valid uploaded lines to the typed ``accepted`` table and invalid lines to ``quarantine``."""
    output = output or new_scratch_path(spark, "uploads")
    with cached(
        parse_lines(deduplicate_lines(read_table(spark, data_dir, "panel_uploads")))
    ) as parsed:
        writes = {
            "accepted": lambda: replace_table(
                get_accepted_lines(parsed), f"{output}/accepted"
            ),
            "quarantine": lambda: replace_table(
                get_rejected_lines(parsed), f"{output}/quarantine"
            ),
        }
        return run_concurrently(spark, writes)["accepted"]


def rejected_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected upload lines with the field that failed validation, so senders can fix them."""
    uploads = repartition_scan_if_needed(read_table(spark, data_dir, "panel_uploads"))
    return get_rejected_lines(parse_lines(uploads)).distinct()


def merge_uploads_into_panel(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert uploaded corrections and new months into the stored panel, unless the existing record is newer.

    The first run initializes the table with the panel's latest reports. Each merge parses only unprocessed lines,
    scans only the sort key ranges that cover their keys, and writes only inserted or updated rows. The commit is
    atomic, so an interrupted merge leaves the table unchanged. A merge with no new lines writes nothing.
    """
    log = BatchLog(spark, output or new_scratch_path(spark, "merged_panel"))
    filed = merging.get_latest_filed_versions(read_panel(spark, data_dir)).withColumn(
        "sector", slot_sort_key()
    )
    panel = Table.holding(
        "panel", filed, SERIES_MONTH_KEY, sorted_by="sector", bounds=SORT_KEY_BOUNDS
    )
    if log.next_batch() == 0:
        log.commit({panel: filed, MERGED_LINES: log.read(MERGED_LINES)})

    uploads = read_table(spark, data_dir, "panel_uploads")
    new_lines, count = materialize_with_count(
        uploads.select(*LINE_KEY).subtract(log.read(MERGED_LINES)), "new_lines"
    )
    if count:
        pruned_uploads = uploads.where(build_range_filter(new_lines, "file_id"))
        lines = join_lookup(pruned_uploads, new_lines, LINE_KEY)
        versions = merging.get_latest_uploaded_versions(
            parse_lines(repartition_join_if_needed(lines, pruned_uploads))
        )
        uploaded = materialize(
            versions.withColumn("sector", slot_sort_key()), "uploaded_versions"
        )
        hashed = uploaded.select("*", key_hash(SERIES_MONTH_KEY))
        existing = log.look_up(panel, hashed, SERIES_MONTH_KEY, exact=False)
        upserts = merging.select_upserts(
            existing, hashed, [KEY_HASH, *SERIES_MONTH_KEY]
        ).drop(KEY_HASH)
        log.commit({panel: upserts, MERGED_LINES: new_lines})
    return log.read(panel).select(
        *SERIES_MONTH_KEY, *AMOUNT_COLUMNS, "hh_count", "as_of", "outcome"
    )


def score_new_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    output: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Incrementally score uploaded files against a stored threshold and return the cumulative results.

    The backlog is split by upload time into ``runs`` batches that are committed separately, so a failure loses at
    most one batch of work. The threshold is computed once from the panel and is not affected by uploads.
    """
    output = output or new_scratch_path(spark, "upload_scores")
    clusterer, threshold = get_or_create_detector(
        load_usable_reports(spark, data_dir), models or data_dir, f"{output}/detector"
    )
    forecaster = load_forecaster(spark, models or data_dir)
    uploads = read_table(spark, data_dir, "panel_uploads")
    log = BatchLog(spark, output)

    arrivals = uploads.groupBy("file_id").agg(F.max("uploaded_at").alias("arrived_at"))
    backlog = materialize(
        arrivals.join(log.read(SCORED_FILES), "file_id", "left_anti"), "backlog"
    )
    for new_files in _split_by_arrival_time(backlog, runs):
        pruned_uploads = uploads.where(build_range_filter(new_files, "file_id"))
        lines = deduplicate_lines(
            join_lookup(pruned_uploads, new_files.select("file_id"), ["file_id"])
        )
        flagged = flag_above_threshold(
            clusterer.score(get_usable_reports(get_accepted_lines(parse_lines(lines)))),
            threshold,
        )
        results = forecaster.predict(flagged).select(*LINE_KEY, *RESULT_COLUMNS[1:])
        log.commit({SCORED_LINES: results, SCORED_FILES: new_files})
    return log.read(SCORED_LINES)


def _split_by_arrival_time(arrivals: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the files into equal time intervals between the earliest and latest ``arrived_at``."""
    first, last = arrivals.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if first is None:
        return []
    boundaries = [
        first + (last - first) * step / num_batches for step in range(1, num_batches)
    ]
    batch_index = sum(
        (
            expr(f"int(arrived_at > TIMESTAMP_NTZ '{boundary}')")
            for boundary in boundaries
        ),
        lit(0),
    )
    return [arrivals.where(batch_index == index) for index in range(num_batches)]
