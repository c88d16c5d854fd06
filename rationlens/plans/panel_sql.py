"""Reference SQL queries for the panel cleaning and preparation jobs."""

from rationlens.plans.inputs_sql import (
    LATEST_REPORTS_CTE,
    YEAR,
    format_per_feature,
    finite_or_null,
    trimmed,
    usable_cte,
)

_DIVISOR_TEMPLATE = "CASE WHEN count(DISTINCT {f}) > 1 THEN stddev_samp({f}) ELSE 0 END"

_PROFILED_COLUMNS = (
    "month",
    "hh_count",
    "allocation",
    "offtake",
    "price_index",
    "rainfall",
    "transport_cost",
    "storage_loss",
)

PUBLISHED_PANEL = f"WITH {usable_cte()} SELECT * EXCLUDE (reported_at) FROM ratios"

RATIO_FEATURES = f"""
WITH {usable_cte()} SELECT record_id, leakage_pct, offtake_pct, per_hh_offtake, over_withdrawal FROM ratios
"""

CALENDAR_FEATURES = f"""
SELECT record_id, {YEAR} AS derived_year, (month - 1) % 12 + 1 AS month_of_year,
    1 + 1e-1 * sin(2 * pi() * month / 12) AS seasonal_factor,
    {finite_or_null("allocation")} / seasonal_factor AS adjusted_allocation,
    CASE WHEN month IS NOT NULL THEN coalesce(year = derived_year, false) END AS year_agrees
FROM (SELECT * REPLACE (CASE WHEN month BETWEEN 1 AND 180 THEN month END AS month) FROM monthly_panel)
"""

QUALITY_PROFILE = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, count(*) FILTER (x IS NULL) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
    count(*) FILTER (isinf(x)) AS infinite_count, count(*) FILTER (isfinite(x)) AS finite_count,
    count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (isfinite(x) AND x < 0) AS negative_count,
    min(x) FILTER (isfinite(x)) AS lowest, max(x) FILTER (isfinite(x)) AS highest
FROM (SELECT {column}::DOUBLE AS x FROM monthly_panel)
""" for column in _PROFILED_COLUMNS)

LATEST_SLOT_REPORTS = f"""
WITH {LATEST_REPORTS_CTE} SELECT state, district, commodity, month, record_id, allocation, offtake, versions FROM standing
"""

MODEL_READY_ROWS = f"""
WITH {usable_cte()}
SELECT record_id, month::DOUBLE AS month, hh_count::DOUBLE AS hh_count, {format_per_feature("{f}")},
    leakage_pct / 100 AS leakage_ratio, offtake / hh_count AS demand_pressure
FROM usable
"""

SPLIT_SUMMARY = f"""
WITH {usable_cte()}
SELECT if(month <= 80, 'train', 'test') AS split, count(*) AS records, min(month) AS first_month,
    max(month) AS last_month, avg(offtake) AS mean_offtake,
    count(DISTINCT [{trimmed("state")}, {trimmed("district")}]) FILTER (state IS NOT NULL AND district IS NOT NULL)
        AS districts
FROM usable GROUP BY 1
"""

FEATURE_SCALES = f"WITH {usable_cte()} " + format_per_feature(
    f"SELECT '{{f}}' AS feature, count(*) AS records, avg({{f}}) AS mean_value, {_DIVISOR_TEMPLATE} AS divisor FROM usable",
    " UNION ALL ",
)

STANDARDIZED_FEATURES = f"""
WITH {usable_cte()}
SELECT record_id, {format_per_feature("CASE WHEN divisor_{f} = 0 THEN 0 ELSE {f} / divisor_{f} END AS {f}")}
FROM usable, (SELECT {format_per_feature(_DIVISOR_TEMPLATE + " AS divisor_{f}")} FROM usable)
"""
