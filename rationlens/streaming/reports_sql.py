"""SQL equivalents of the report streams' final output, after all reports have been processed."""

from rationlens.plans.inputs_sql import (
    PREDICTIONS_CTE,
    SCORED_CTE,
    quantile,
    trimmed,
    usable_cte,
)

ANOMALY_ALERTS = f"""
WITH RECURSIVE {usable_cte()}, {SCORED_CTE}, {PREDICTIONS_CTE}
SELECT record_id, state, district, month, cluster, prediction, anomaly_score
FROM scored JOIN predictions USING (record_id)
WHERE anomaly_score > (SELECT {quantile("anomaly_score", 95)} FROM scored WHERE month <= 80)
"""

OVER_WITHDRAWAL_WINDOWS = f"""
SELECT {trimmed("state")} AS state, date_trunc('week', reported_at)::DATE - 7 * range::INTEGER AS window_start,
    count(*) AS reports, count(*) FILTER (offtake > allocation) AS over_withdrawals,
    coalesce(sum(offtake - allocation) FILTER (offtake > allocation), 0) AS excess
FROM monthly_panel, range(4) WHERE state IS NOT NULL AND isfinite(allocation) AND isfinite(offtake) GROUP BY 1, 2
"""

DISTRICT_RISK = f"""
WITH RECURSIVE {usable_cte()}, {SCORED_CTE}, {PREDICTIONS_CTE}
SELECT {trimmed("state")} AS state, {trimmed("district")} AS district, count(*) AS records,
    avg(anomaly_score) AS avg_risk, max(anomaly_score) AS peak_risk,
    sqrt(avg(pow(prediction - offtake, 2))) AS forecast_rmse,
    last(record_id ORDER BY reported_at, record_id) AS last_record_id,
    last(anomaly_score ORDER BY reported_at, record_id) AS last_risk
FROM scored JOIN predictions USING (record_id) WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY 1, 2
"""
