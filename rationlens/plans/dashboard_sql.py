"""SQL equivalents of the dashboard jobs."""

from rationlens.plans.inputs_sql import (
    FLAGGED_CTE,
    PREDICTIONS_CTE,
    SCORED_CTE,
    LATEST_REPORTS_CTE,
    YEAR,
    rounded,
    selections_cte,
    trimmed,
    usable_cte,
)

_REGIONS_CTE = """
regions AS (
    SELECT DISTINCT name ->> '$' AS region_name
    FROM (
        SELECT unnest(json_extract(if(json_valid(geojson), geojson, '{}'), '$.features[*].properties.NAME_1')) AS name
        FROM region_shapes
    )
    WHERE json_type(name) = 'VARCHAR'
)"""

_REGION_RISK_CTE = f"""{_REGIONS_CTE},
region_risk AS (
    SELECT region_name, count(*) AS records, avg(anomaly_score) AS avg_risk
    FROM scored LEFT JOIN state_aliases ON spelling = {trimmed("state")}
        JOIN regions ON region_name = coalesce(map_name, {trimmed("state")})
    GROUP BY region_name
)"""

_DISPLAY_COLUMNS = f"record_id, {trimmed('state')} AS state, district, month, anomaly_score, is_anomaly, prediction"

KPI_SUMMARY = f"""
WITH {usable_cte()}, {FLAGGED_CTE}, {selections_cte("flagged")}
SELECT selection, (row_number() OVER (ORDER BY selection <> 'All', selection) - 1)::INTEGER AS list_order,
    count(*) AS records, sum(is_anomaly)::BIGINT AS anomalies, {rounded("avg(anomaly_score)", 2)} AS avg_risk
FROM selections GROUP BY selection
"""

TOP_ANOMALIES = f"""
WITH RECURSIVE {usable_cte()}, {FLAGGED_CTE}, {PREDICTIONS_CTE}, {selections_cte("flagged")}
SELECT selection,
    (row_number() OVER (PARTITION BY selection ORDER BY anomaly_score DESC, record_id))::INTEGER AS place, {_DISPLAY_COLUMNS}
FROM selections JOIN predictions USING (record_id) QUALIFY place <= 20
"""

ANOMALIES_BY_STATE = f"""
WITH {usable_cte()}, {FLAGGED_CTE},
states AS (
    SELECT {trimmed("state")} AS state, sum(is_anomaly)::BIGINT AS anomalies, anomalies / count(*) AS anomaly_rate
    FROM flagged WHERE state IS NOT NULL GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY anomalies DESC, state))::INTEGER AS place FROM states
"""

FORECAST_VS_ACTUAL = f"""
WITH RECURSIVE {usable_cte()}, {PREDICTIONS_CTE}, {selections_cte("forecast")}
SELECT selection, month, count(*) AS records, avg(offtake) AS mean_offtake, avg(prediction) AS mean_prediction
FROM selections GROUP BY selection, month
"""

TOP_RISK_DISTRICTS = f"""
WITH {usable_cte()}, {SCORED_CTE}, {selections_cte("scored")}
SELECT selection,
    (row_number() OVER (PARTITION BY selection ORDER BY avg(anomaly_score) DESC, district))::INTEGER AS place,
    district, count(*) AS records, avg(anomaly_score) AS avg_risk
FROM selections WHERE district IS NOT NULL GROUP BY selection, district QUALIFY place <= 10
"""

DISTRICT_RISK_TREND = f"""
WITH {LATEST_REPORTS_CTE}, {usable_cte("standing")}, {SCORED_CTE},
risks AS (
    SELECT state, district, {YEAR} AS year, count(*) AS records, avg(anomaly_score) AS avg_risk
    FROM scored GROUP BY 1, 2, 3
)
SELECT r.*, p.avg_risk AS previous_risk,
    (row_number() OVER (PARTITION BY r.year ORDER BY r.avg_risk DESC, r.state, r.district))::INTEGER AS place
FROM risks r LEFT JOIN risks p ON p.state = r.state AND p.district = r.district AND p.year = r.year - 1
"""

ANOMALY_STREAKS = f"""
WITH {LATEST_REPORTS_CTE}, {usable_cte("standing")}, {FLAGGED_CTE},
starts AS (
    SELECT *,
        lag(month) OVER (PARTITION BY state, district, commodity ORDER BY month) IS DISTINCT FROM month - 1 AS opens
    FROM flagged WHERE is_anomaly = 1
),
runs AS (
    SELECT *, max(month) FILTER (opens) OVER (PARTITION BY state, district, commodity ORDER BY month) AS first_month
    FROM starts
)
SELECT state, district, commodity, first_month, max(month) AS last_month, count(*)::INTEGER AS month_count,
    max(anomaly_score) AS peak_score
FROM runs GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

STATE_RISK_MAP = (
    f"WITH {usable_cte()}, {SCORED_CTE}, {_REGION_RISK_CTE} SELECT * FROM region_risk"
)

# DuckDB's levenshtein operates on bytes, so first encode each character as one byte: its index in a shared alphabet.
UNMAPPED_STATES = f"""
WITH {_REGIONS_CTE},
states AS (
    SELECT {trimmed("state")} AS state, coalesce(map_name, {trimmed("state")}) AS mapped_name, count(*) AS records
    FROM monthly_panel LEFT JOIN state_aliases ON spelling = {trimmed("state")}
    WHERE state IS NOT NULL GROUP BY 1, 2
),
letters AS (
    SELECT *, regexp_extract_all(lower(mapped_name), '(?s).') AS ours,
        regexp_extract_all(lower(region_name), '(?s).') AS theirs, list_sort(list_distinct(ours || theirs)) AS alphabet
    FROM states LEFT JOIN regions ON true WHERE mapped_name NOT IN (SELECT region_name FROM regions)
)
SELECT state, mapped_name, records, region_name AS nearest_region,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)::INTEGER) FOR letter IN ours], ''),
        array_to_string([chr(list_position(alphabet, letter)::INTEGER) FOR letter IN theirs], '')
    )::INTEGER AS edits
FROM letters QUALIFY row_number() OVER (PARTITION BY state ORDER BY edits, region_name) = 1
"""

STATE_DRILLDOWN = f"""
WITH RECURSIVE {usable_cte()}, {FLAGGED_CTE}, {PREDICTIONS_CTE}
SELECT {_DISPLAY_COLUMNS} FROM flagged JOIN predictions USING (record_id) WHERE {trimmed("state")} = 'Velmara Plains'
"""

DASHBOARD_SECTIONS = f"""
WITH RECURSIVE {usable_cte()}, {FLAGGED_CTE}, {PREDICTIONS_CTE}, {_REGION_RISK_CTE}
SELECT 'kpi' AS section, 'records' AS label, count(*)::DOUBLE AS value FROM flagged
UNION ALL SELECT 'kpi', 'anomalies', count(*) FILTER (is_anomaly = 1) FROM flagged
UNION ALL SELECT 'kpi', 'avg_risk', {rounded("avg(anomaly_score)", 2)} FROM flagged
UNION ALL (SELECT 'top', record_id::VARCHAR, anomaly_score FROM flagged ORDER BY anomaly_score DESC, record_id LIMIT 20)
UNION ALL SELECT 'state', {trimmed("state")}, sum(is_anomaly) FROM flagged WHERE state IS NOT NULL GROUP BY 2
UNION ALL SELECT 'actual', month::VARCHAR, avg(offtake) FROM forecast GROUP BY 2
UNION ALL SELECT 'forecast', month::VARCHAR, avg(prediction) FROM forecast GROUP BY 2
UNION ALL (
    SELECT 'district', district, avg(anomaly_score) FROM flagged WHERE district IS NOT NULL
    GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10
)
UNION ALL SELECT 'map', region_name, avg_risk FROM region_risk
"""
