"""SQL equivalents of the detector jobs that do not use random initialization."""

from rationlens.plans.inputs_sql import (
    SCALED_CTE,
    SQUARED_DISTANCE,
    format_per_feature,
    trimmed,
    usable_cte,
)


def _assignment_cte(step: int) -> str:
    return f"""
assigned_{step} AS MATERIALIZED (
    SELECT cluster_no, {format_per_feature("scaled_{f}")}, {SQUARED_DISTANCE} AS squared
    FROM scaled, centers_{step} c
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY squared, cluster_no) = 1
)"""


def _iteration_cte(step: int) -> str:
    return f"""{_assignment_cte(step)},
centers_{step + 1} AS MATERIALIZED (
    SELECT cluster_no, {format_per_feature("coalesce(avg(scaled_{f}), any_value(c.{f})) AS {f}")}
    FROM centers_{step} c LEFT JOIN assigned_{step} USING (cluster_no) GROUP BY cluster_no
)"""


REFINED_CENTERS = f"""
WITH {usable_cte()}, {SCALED_CTE},
centers_0 AS (SELECT * EXCLUDE (model_name) FROM saved_centers WHERE model_name = 'current'),
{",".join(map(_iteration_cte, range(8)))}, {_assignment_cte(8)}
SELECT c.*, count(squared) AS records, coalesce(sum(squared), 0) AS cost
FROM centers_8 c LEFT JOIN assigned_8 USING (cluster_no) GROUP BY ALL
"""

_STATE_SQUARED_DISTANCE = format_per_feature(
    "pow(if(s.{f} = 0, 0, u.{f} / s.{f}) - c.{f}, 2)", " + "
)

STATE_DETECTOR_RESULTS = f"""
WITH {usable_cte()}
SELECT record_id, {trimmed("u.state")} AS state, district, month, cluster_no AS cluster,
    sqrt({_STATE_SQUARED_DISTANCE}) AS anomaly_score, (anomaly_score > threshold)::INTEGER AS is_anomaly
FROM usable u LEFT JOIN saved_state_scales s ON s.state = {trimmed("u.state")}
    LEFT JOIN saved_state_centers c ON c.state = s.state
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY anomaly_score, cluster_no) = 1
"""

FRAUD_RATINGS = f"""
WITH RECURSIVE {usable_cte()},
walk AS (
    SELECT record_id, t.* FROM usable, saved_fraud_trees t WHERE node_no = 1
    UNION ALL
    SELECT record_id, t.*
    FROM walk w JOIN usable USING (record_id) JOIN saved_fraud_trees t ON t.tree_no = w.tree_no
        AND t.node_no = 2 * w.node_no
            + if(CASE w.feature {format_per_feature("WHEN '{f}' THEN {f}", " ")} END <= w.threshold, 0, 1)
    WHERE w.feature IS NOT NULL
)
SELECT record_id, state, district, month, avg(fraud_share) AS fraud_probability,
    CASE greatest(sum(over_withdrawal_share), sum(diversion_share), sum(ghost_share))
        WHEN sum(over_withdrawal_share) THEN 'over_withdrawal' WHEN sum(diversion_share) THEN 'diversion' ELSE 'ghost'
    END AS likely_type
FROM usable JOIN walk USING (record_id) WHERE feature IS NULL GROUP BY ALL
"""
