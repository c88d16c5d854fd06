"""SQL equivalents of the model evaluation jobs."""

from rationlens.plans.inputs_sql import (
    FLAGGED_CTE,
    PREDICTIONS_CTE,
    SCORED_CTE,
    LATEST_REPORTS_CTE,
    YEAR,
    format_per_feature,
    quantile,
    selections_cte,
    trimmed,
    usable_cte,
)

CLUSTERER_SILHOUETTES = f"""
WITH {usable_cte()}, {SCORED_CTE},
points AS (
    SELECT *, {format_per_feature("scaled_{f} * scaled_{f}", " + ")} AS norm FROM scaled JOIN model_scores USING (record_id)
),
clusters AS (
    SELECT model_name, cluster AS other, count(*) AS n, sum(norm) AS norms, {format_per_feature("sum(scaled_{f}) AS sum_{f}")}
    FROM points GROUP BY 1, 2
),
to_clusters AS (
    SELECT model_name, record_id, cluster, other, n,
        n * norm + norms - 2 * ({format_per_feature("scaled_{f} * sum_{f}", " + ")}) AS total
    FROM points JOIN clusters USING (model_name)
),
per_row AS (
    SELECT model_name, record_id, cluster, max(total / nullif(n - 1, 0)) FILTER (other = cluster) AS a,
        min(total / n) FILTER (other <> cluster) AS b
    FROM to_clusters GROUP BY 1, 2, 3
),
models AS (
    SELECT model_name, count(record_id) AS records, count(DISTINCT cluster)::INTEGER AS clusters_used,
        CASE WHEN clusters_used > 1 THEN avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) END AS silhouette
    FROM (SELECT DISTINCT model_name FROM saved_centers) LEFT JOIN per_row USING (model_name) GROUP BY model_name
)
SELECT *, silhouette IS NOT NULL AND row_number() OVER (ORDER BY silhouette DESC, model_name DESC) = 1 AS chosen
FROM models
"""

FORECASTER_ERRORS = f"""
WITH RECURSIVE {usable_cte()}, {PREDICTIONS_CTE},
errors AS (
    SELECT model_name, prediction - offtake AS miss FROM usable JOIN model_predictions USING (record_id)
    WHERE month > 80
),
models AS (
    SELECT model_name, count(miss) AS records, sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT DISTINCT model_name FROM saved_trees) LEFT JOIN errors USING (model_name) GROUP BY model_name
)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, model_name DESC) = 1 AS chosen FROM models
"""

MODEL_FLAG_CHANGES = f"""
WITH {usable_cte()}, {SCORED_CTE},
thresholds AS (SELECT model_name, {quantile("anomaly_score", 95)} AS threshold FROM model_scores GROUP BY model_name),
flags AS (SELECT *, anomaly_score > threshold AS flag FROM model_scores JOIN thresholds USING (model_name))
SELECT a.cluster AS current_cluster, b.cluster AS candidate_cluster, count(*) AS records,
    count(*) FILTER (a.flag AND b.flag) AS flagged_both, count(*) FILTER (a.flag AND NOT b.flag) AS only_current,
    count(*) FILTER (b.flag AND NOT a.flag) AS only_candidate
FROM flags a JOIN flags b USING (record_id) WHERE a.model_name = 'current' AND b.model_name = 'candidate' GROUP BY 1, 2
"""

DETECTOR_QUALITY = f"""
WITH {usable_cte()}, {FLAGGED_CTE}, {selections_cte("flagged")}
SELECT selection, count(*) FILTER (is_anomaly = 1 AND is_fraud = 1) AS true_pos,
    count(*) FILTER (is_anomaly = 1 AND is_fraud = 0) AS false_pos,
    count(*) FILTER (is_anomaly = 0 AND is_fraud = 1) AS false_neg,
    count(*) FILTER (is_anomaly = 0 AND is_fraud = 0) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS flag_recall
FROM selections WHERE is_fraud IN (0, 1) GROUP BY selection
"""

THRESHOLD_SWEEP = f"""
WITH {usable_cte()}, {SCORED_CTE},
thresholds AS (
    SELECT pct, {quantile("anomaly_score", "pct")} AS threshold
    FROM scored, (SELECT range::INTEGER AS pct FROM range(80, 100)) GROUP BY pct
)
SELECT pct, threshold, count(*) FILTER (anomaly_score > threshold) AS flagged,
    count(*) FILTER (anomaly_score > threshold AND is_fraud = 1) AS hits,
    count(*) FILTER (anomaly_score > threshold AND is_fraud = 0) AS false_alarms,
    hits / nullif(hits + false_alarms, 0) AS flag_precision,
    hits / nullif(count(*) FILTER (is_fraud = 1), 0) AS flag_recall
FROM thresholds, scored GROUP BY pct, threshold
"""

RANKING_QUALITY = f"""
WITH {usable_cte()}, {SCORED_CTE},
wanted AS (
    SELECT DISTINCT model_name, unnest(['over_withdrawal', 'diversion', 'ghost', 'any']) AS kind FROM saved_centers
),
ranks AS (
    SELECT model_name, kind, is_fraud,
        rank() OVER (PARTITION BY model_name, kind ORDER BY anomaly_score)
            + (count(*) OVER (PARTITION BY model_name, kind, anomaly_score) - 1) / 2 AS mid_rank
    FROM usable JOIN model_scores USING (record_id) JOIN wanted USING (model_name)
    WHERE is_fraud = 0 OR (is_fraud = 1 AND (kind = 'any' OR kind = fraud_type))
)
SELECT model_name, kind AS fraud_type, count(*) FILTER (is_fraud = 1) AS positives,
    count(*) FILTER (is_fraud = 0) AS negatives,
    (sum(mid_rank) FILTER (is_fraud = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM wanted LEFT JOIN ranks USING (model_name, kind) GROUP BY model_name, kind
"""

FORECAST_ERROR_BY_SEGMENT = f"""
WITH RECURSIVE {usable_cte()}, {PREDICTIONS_CTE}
SELECT {trimmed("state")} AS state, {trimmed("commodity")} AS commodity,
    (1 + floor((month - 81) / 12))::INTEGER AS horizon_year, count(*) AS records,
    sqrt(avg(pow(prediction - offtake, 2))) AS rmse, avg(abs(prediction - offtake)) AS mae,
    avg(offtake) AS mean_offtake, avg(prediction) AS mean_prediction
FROM forecast WHERE state IS NOT NULL AND commodity IS NOT NULL GROUP BY 1, 2, 3
"""

SEASONAL_NAIVE_ERRORS = f"""
WITH RECURSIVE {LATEST_REPORTS_CTE}, {usable_cte("standing")}, {PREDICTIONS_CTE}
SELECT f.state, count(*) AS pairs, sqrt(avg(pow(f.offtake - e.offtake, 2))) AS naive_rmse,
    sqrt(avg(pow(f.offtake - f.prediction, 2))) AS model_rmse
FROM forecast f
    JOIN usable e ON (e.state, e.district, e.commodity, e.month) = (f.state, f.district, f.commodity, f.month - 12)
GROUP BY 1
"""

FEATURE_DRIFT = f"""
WITH {usable_cte()},
feature_values AS (
    SELECT month, {YEAR} AS year, unnest([{format_per_feature("'{f}'")}]) AS feature, unnest([{format_per_feature("{f}")}]) AS x
    FROM usable
),
cuts AS (
    SELECT feature, [{", ".join(quantile("x", percent) for percent in range(10, 100, 10))}] AS points
    FROM feature_values WHERE month <= 80 GROUP BY feature
),
binned AS (
    SELECT feature, CASE WHEN month > 80 THEN year END AS year,
        {" + ".join(f"(points[{index}] < x)::INTEGER" for index in range(1, 10))} AS own_bin
    FROM feature_values JOIN cuts USING (feature)
),
shares AS (
    SELECT feature, year, range AS bin, count(*) AS records,
        (count(*) FILTER (own_bin = range) + 1) / (count(*) + 10) AS part
    FROM binned, range(10) GROUP BY 1, 2, 3
)
SELECT feature, q.year, q.records, sum((q.part - p.part) * ln(q.part / p.part)) AS psi
FROM shares q JOIN shares p USING (feature, bin) WHERE q.year IS NOT NULL AND p.year IS NULL GROUP BY 1, 2, 3
"""
