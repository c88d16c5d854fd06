"""SQL for the expected model results after an export/import round trip."""

from rationlens.plans.inputs_sql import PREDICTIONS_CTE, SCORED_CTE, usable_cte

RESULTS_OF_BOTH_MODELS = f"""
WITH RECURSIVE {usable_cte()}, {SCORED_CTE}, {PREDICTIONS_CTE},
numbering AS (
    SELECT model_name, cluster_no AS cluster, rank() OVER (PARTITION BY model_name ORDER BY cluster_no) - 1 AS position
    FROM saved_centers
)
SELECT model_name, record_id, position::INTEGER AS cluster, anomaly_score, prediction
FROM model_scores JOIN numbering USING (model_name, cluster) JOIN model_predictions USING (model_name, record_id)
"""
