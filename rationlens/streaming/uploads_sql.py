"""Reference SQL for the upload stream's status counts after all lines have been processed."""

from rationlens.plans.uploads_sql import LINES_CTE

UPLOAD_STATUS_COUNTS = f"""
WITH {LINES_CTE}
SELECT file_id, count(*) AS line_count, count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'blank') AS blank, count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'header') AS header, count(*) FILTER (status = 'bad_number') AS bad_number,
    count(*) FILTER (status = 'bad_key') AS bad_key
FROM judged_lines GROUP BY file_id
"""
