"""SQL equivalents of the district and household jobs."""

from rationlens.plans.inputs_sql import (
    HOUSEHOLDS_CTE,
    LATEST_REPORTS_CTE,
    YEAR,
    trimmed,
    usable_cte,
)
from rationlens.plans.returns_sql import FIRST_RETURNS_CTE, STATE_YEARS_CTE

_DISTRICT_CODE = "upper(substr(state, 1, 3)) || '_D' || printf('%02d', district_no)"

_DISTRICTS_CTE = f"""
districts AS (
    SELECT DISTINCT state, district_no, {_DISTRICT_CODE} AS district
    FROM district_register WHERE state IS NOT NULL AND district_no IS NOT NULL
)"""

DISTRICT_CODES = f"""
WITH {_DISTRICTS_CTE} SELECT *, count(DISTINCT state) OVER (PARTITION BY district) AS states_sharing FROM districts
"""

REGISTER_COVERAGE = f"""
WITH {LATEST_REPORTS_CTE},
registered AS (
    SELECT DISTINCT state, {_DISTRICT_CODE} AS district, true AS is_registered
    FROM (SELECT {trimmed("state")} AS state, district_no FROM district_register)
    WHERE state <> '' AND district_no IS NOT NULL
),
reporting AS (
    SELECT state, district, count(DISTINCT month) AS month_count, max(month) AS last_month FROM slotted GROUP BY ALL
)
SELECT state, district,
    CASE WHEN is_registered IS NULL THEN 'unregistered' WHEN month_count IS NULL THEN 'silent' ELSE 'reporting' END
        AS status,
    coalesce(month_count, 0) AS months_reported, last_month
FROM registered FULL JOIN reporting USING (state, district)
"""

EXPANDED_PANEL = f"""
WITH {STATE_YEARS_CTE}, {_DISTRICTS_CTE},
bases AS (
    SELECT state, year AS base_year, district, allocation / (12 * d) AS a, offtake / (12 * d) AS o,
        trunc(hh_total / d)::BIGINT AS hh_count
    FROM state_years JOIN (SELECT *, count(*) OVER (PARTITION BY state) AS d FROM districts) USING (state)
),
grid AS (
    SELECT *, a * (1 + 1e-1 * sin(2 * pi() * month / 12)) AS allocation, allocation * o / (a + 1e-6) AS offtake
    FROM bases, (SELECT range::INTEGER AS month FROM range(1, 181)),
        (SELECT unnest(['Rice', 'Wheat', 'Sugar', 'Dal', 'Kerosene', 'Edible Oil']) AS commodity)
), {usable_cte("grid")}
SELECT state, base_year, district, month, commodity, {YEAR} AS year, allocation, offtake, hh_count,
    leakage_pct, offtake_pct, per_hh_offtake, over_withdrawal
FROM ratios
"""

TOTALS_SPREAD_BY_HOUSEHOLDS = f"""
WITH {FIRST_RETURNS_CTE}, {LATEST_REPORTS_CTE},
latest AS (
    SELECT state, district, hh_count AS weight FROM slotted WHERE hh_count > 0
    QUALIFY row_number() OVER (PARTITION BY state, district ORDER BY month DESC, reported_at DESC, record_id DESC) = 1
),
weights AS (SELECT *, sum(weight) OVER (PARTITION BY state)::DOUBLE AS state_weight FROM latest)
SELECT state, year, district, range::INTEGER AS month_of_year,
    allocation * weight / state_weight / 12 AS allocation, offtake * weight / state_weight / 12 AS offtake
FROM first_returns JOIN weights USING (state), range(1, 13)
"""

OFFTAKE_PER_HOUSEHOLD = f"""
WITH {LATEST_REPORTS_CTE}, {HOUSEHOLDS_CTE},
sums AS (
    SELECT state, {YEAR} AS year, commodity, sum(offtake) AS offtake
    FROM standing WHERE isfinite(offtake) GROUP BY 1, 2, 3
)
SELECT sums.*, coalesce(h.hh_total, 50000) AS hh_total, h.hh_total IS NULL AS defaulted,
    offtake / nullif(coalesce(h.hh_total, 50000), 0) * 1000 AS per_hh_offtake
FROM sums LEFT JOIN households h USING (state)
"""
