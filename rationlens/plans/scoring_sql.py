"""SQL equivalents of the batch scoring jobs."""

from rationlens.plans.inputs_sql import (
    FLAGGED_CTE,
    PREDICTIONS_CTE,
    SCORED_CTE,
    YEAR,
    format_per_feature,
    quantile,
    rounded,
    trimmed,
    usable_cte,
)

HOLDOUT_FORECAST = f"""
WITH RECURSIVE {usable_cte()}, {PREDICTIONS_CTE} SELECT record_id, state, month, offtake, prediction FROM forecast
"""

_EFFECTS = ", ".join(
    rounded(f"coalesce(sum(credit) FILTER (feature = '{name}'), 0)", 6)
    + f" AS {name}_effect"
    for name in ("month", "hh_count", "price_index", "rainfall")
)

EXPLAINED_FORECAST = f"""
WITH RECURSIVE {usable_cte()}, {PREDICTIONS_CTE},
steps AS (
    SELECT record_id, feature, if(node_no = 1, weight * node_value, 0) AS start,
        weight * (lead(node_value) OVER (PARTITION BY record_id, tree_no ORDER BY node_no) - node_value) AS credit
    FROM walk WHERE model_name = 'current' AND month > 80
)
SELECT record_id, prediction, sum(start) AS baseline, {_EFFECTS}
FROM steps JOIN predictions USING (record_id) GROUP BY ALL
"""

BACKFILLED_YEARS = f"""
WITH {usable_cte()}, {SCORED_CTE}
SELECT {YEAR} AS year, model_name, count(*) AS records, avg(anomaly_score) AS avg_risk
FROM usable JOIN model_scores USING (record_id)
WHERE model_name = if({YEAR} >= 2029, 'candidate', 'current') GROUP BY 1, 2
"""

ANOMALIES = f"""
WITH {usable_cte()}, {FLAGGED_CTE}
SELECT record_id, state, district, month, commodity, cluster, anomaly_score, threshold FROM flagged WHERE is_anomaly = 1
"""

ANOMALIES_PER_STATE = f"""
WITH {usable_cte()}, {SCORED_CTE},
scores AS (SELECT record_id, {trimmed("state")} AS state, anomaly_score FROM scored),
thresholds AS (SELECT state, {quantile("anomaly_score", 95)} AS threshold FROM scores GROUP BY state)
SELECT s.*, threshold FROM scores s JOIN thresholds t ON s.state IS NOT DISTINCT FROM t.state
WHERE anomaly_score > threshold
"""

EXPLAINED_ANOMALIES = f"""
WITH {usable_cte()}, {FLAGGED_CTE},
lists AS (
    SELECT record_id, anomaly_score, [{format_per_feature("'{f}'")}] AS names, [{format_per_feature("r.{f}")}] AS observed,
        [{format_per_feature("c.{f} * divisor_{f}")}] AS typical,
        [{format_per_feature("(scaled_{f} - c.{f}) * (scaled_{f} - c.{f})")}] AS gaps,
        list_position(gaps, list_max(gaps)) AS widest
    FROM flagged r JOIN saved_centers c ON c.model_name = 'current' AND c.cluster_no = r.cluster
    WHERE is_anomaly = 1
)
SELECT record_id, anomaly_score, names[widest] AS feature, observed[widest] AS observed, typical[widest] AS typical,
    gaps[widest] / list_sum(gaps) AS gap_share
FROM lists
"""

CLUSTER_PROFILES = f"""
WITH {usable_cte()}, {FLAGGED_CTE}
SELECT cluster_no AS cluster, count(record_id) AS records, count(*) FILTER (is_anomaly = 1) AS anomalies,
    avg(anomaly_score) AS avg_risk, {format_per_feature("avg(r.{f}) AS {f}")}
FROM saved_centers c LEFT JOIN flagged r ON r.cluster = c.cluster_no
WHERE c.model_name = 'current' GROUP BY cluster_no
"""
