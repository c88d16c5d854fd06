"""SQL equivalents of the upload jobs."""

from rationlens.plans.inputs_sql import (
    PREDICTIONS_CTE,
    SCORED_CTE,
    LATEST_REPORTS_CTE,
    number,
    quantile,
    trimmed,
    usable_cte,
)

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

LINES_CTE = f"""
split_lines AS (
    SELECT DISTINCT *, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{13}}') AS well_formed,
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] AS f
    FROM panel_uploads
),
typed_lines AS (
    SELECT file_id, line_no, uploaded_at, line_text, well_formed,
        {trimmed("f[1]")} AS state, {trimmed("f[2]")} AS district, {number("f[3]")} AS year, {number("f[4]")} AS month,
        {trimmed("f[5]")} AS commodity, {number("f[6]")} AS allocation, {number("f[7]")} AS offtake,
        {number("f[8]")} AS hh_count, {trimmed("f[9]")} AS fraud_type, {number("f[10]")} AS is_fraud,
        {number("f[11]")} AS price_index, {number("f[12]")} AS rainfall, {number("f[13]")} AS transport_cost,
        {number("f[14]")} AS storage_loss
    FROM split_lines
),
judged_lines AS (
    SELECT *,
        CASE WHEN month IS NULL THEN 'month' WHEN allocation IS NULL THEN 'allocation'
            WHEN offtake IS NULL THEN 'offtake' WHEN hh_count IS NULL THEN 'hh_count'
            WHEN price_index IS NULL THEN 'price_index' WHEN rainfall IS NULL THEN 'rainfall'
            WHEN transport_cost IS NULL THEN 'transport_cost' WHEN storage_loss IS NULL THEN 'storage_loss'
        END AS bad_number,
        CASE WHEN state = '' THEN 'state' WHEN district = '' THEN 'district'
            WHEN month <> floor(month) OR month NOT BETWEEN 1 AND 180 THEN 'month'
            WHEN commodity = '' THEN 'commodity'
        END AS bad_key,
        CASE WHEN coalesce({trimmed("line_text")}, '') = '' THEN 'blank' WHEN NOT well_formed THEN 'malformed'
            WHEN state = 'state' THEN 'header' WHEN bad_number IS NOT NULL THEN 'bad_number'
            WHEN bad_key IS NOT NULL THEN 'bad_key' ELSE 'accepted'
        END AS status
    FROM typed_lines
),
accepted AS (
    SELECT file_id, line_no, uploaded_at, state, district,
        CASE WHEN year = floor(year) AND year BETWEEN 1 AND 9999 THEN try_cast(year AS INTEGER) END AS year,
        try_cast(month AS INTEGER) AS month, commodity, allocation, offtake, hh_count,
        nullif(fraud_type, '') AS fraud_type, CASE is_fraud WHEN 0 THEN 0 WHEN 1 THEN 1 END AS is_fraud,
        price_index, rainfall, transport_cost, storage_loss
    FROM judged_lines WHERE status = 'accepted'
)"""

ACCEPTED_LINES = f"WITH {LINES_CTE} SELECT * EXCLUDE (uploaded_at) FROM accepted"

REJECTED_LINES = f"""
WITH {LINES_CTE}
SELECT file_id, line_no, status,
    CASE status WHEN 'bad_number' THEN bad_number WHEN 'bad_key' THEN bad_key END AS field_name, line_text
FROM judged_lines WHERE status IN ('malformed', 'bad_number', 'bad_key')
"""

MERGED_PANEL = f"""
WITH {LINES_CTE}, {LATEST_REPORTS_CTE},
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY state, district, commodity, month ORDER BY uploaded_at DESC, file_id DESC, line_no DESC
    ) = 1
),
compared AS (
    SELECT state, district, commodity, month,
        CASE WHEN reported_at IS NULL THEN 'inserted' WHEN uploaded_at >= reported_at THEN 'updated' ELSE 'kept' END
            AS outcome,
        if(outcome = 'kept', s.allocation, u.allocation) AS allocation,
        if(outcome = 'kept', s.offtake, u.offtake) AS offtake,
        if(outcome = 'kept', s.hh_count, u.hh_count) AS hh_count,
        if(outcome = 'kept', reported_at, uploaded_at) AS as_of
    FROM standing s FULL JOIN latest u USING (state, district, commodity, month)
)
SELECT * EXCLUDE (outcome), outcome FROM compared
"""

SCORED_UPLOADS = f"""
WITH RECURSIVE {LINES_CTE},
panel_threshold AS (WITH {usable_cte()}, {SCORED_CTE} SELECT {quantile("anomaly_score", 95)} AS threshold FROM scored),
keyed_lines AS (SELECT file_id || ':' || line_no AS record_id, * FROM accepted),
{usable_cte("keyed_lines")}, {SCORED_CTE}, {PREDICTIONS_CTE}
SELECT file_id, line_no, state, district, month, cluster, prediction, anomaly_score,
    coalesce(anomaly_score > threshold, false)::INTEGER AS is_anomaly
FROM scored JOIN predictions USING (record_id), panel_threshold
"""
