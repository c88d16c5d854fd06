"""Streaming ingestion of uploaded lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationlens.operators.pruning import build_range_filter
from rationlens.operators.uploads import (
    LINE_KEY,
    STATUSES,
    get_accepted_lines,
    deduplicate_lines,
    parse_lines,
    get_rejected_lines,
    count_lines_by_status,
)
from rationlens.sources.batch_log import BatchLog, Table
from rationlens.sources.scratch import cached, new_scratch_path
from rationlens.sources.tables import REPORT_FIELDS, to_ddl
from rationlens.streaming.runner import BATCHES, StreamRun

ACCEPTED = Table(
    "accepted",
    to_ddl(
        {"file_id": "bigint", "line_no": "int", **REPORT_FIELDS, "hh_count": "double"}
    ),
)
QUARANTINE = Table(
    "quarantine",
    "file_id bigint, line_no int, status string, field_name string, line_text string",
)
SEEN_LINES = Table("seen", "file_id bigint, line_no int", sorted_by="file_id")
STATUS_COUNTS = Table(
    "tally",
    to_ddl(dict.fromkeys(("file_id", "line_count", *STATUSES), "bigint")),
    ("file_id",),
    "file_id",
)


def stream_ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None
) -> DataFrame:
    """Write each uploaded line once to ``accepted`` or ``quarantine`` and update per-file status counts in ``tally``.

    A line may be redelivered at any time, so every line key is stored for deduplication, in the narrow ``seen`` table
    rather than in executor memory. Each batch reads only the ranges of that table that contain its file IDs.
    """
    run = StreamRun(
        spark, root or new_scratch_path(spark, "upload_stream"), batches, interval
    )
    deliveries = run.open(data_dir, "panel_uploads", [*LINE_KEY, "line_text"])
    return run.process(deliveries, _ingest).read(STATUS_COUNTS)


def _ingest(deliveries: DataFrame, log: BatchLog) -> None:
    with cached(deduplicate_lines(deliveries)) as lines:
        file_ranges = build_range_filter(lines, "file_id") if log.next_batch() else None
        seen_keys = log.look_up(
            SEEN_LINES, lines, LINE_KEY, exact=False, ranges=file_ranges
        )
        # The inexact lookup may also return counts for other files, which are written back unchanged.
        existing_counts = log.look_up(
            STATUS_COUNTS, lines, STATUS_COUNTS.keys, exact=False, ranges=file_ranges
        )
        with cached(
            parse_lines(lines.join(seen_keys, list(LINE_KEY), "left_anti"))
        ) as parsed:
            counts = count_lines_by_status(parsed).union(existing_counts)
            updated_counts = counts.groupBy("file_id").agg(
                *[F.sum(name).alias(name) for name in counts.columns[1:]]
            )
            lines_by_table = {
                ACCEPTED: get_accepted_lines(parsed),
                QUARANTINE: get_rejected_lines(parsed),
            }
            log.commit(
                {
                    **lines_by_table,
                    SEEN_LINES: parsed.select(*LINE_KEY),
                    STATUS_COUNTS: updated_counts,
                }
            )
