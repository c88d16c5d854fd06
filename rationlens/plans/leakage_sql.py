"""Reference SQL queries for the leakage and misuse pattern jobs."""

from rationlens.plans.inputs_sql import LATEST_REPORTS_CTE, YEAR, rounded, usable_cte

_PATTERNS_CTE = """
patterns AS (
    SELECT *,
        CASE WHEN isfinite(allocation) AND isfinite(offtake) AND allocation > 0 AND offtake >= 0
            THEN offtake / allocation END AS ratio,
        CASE WHEN ratio IS NULL THEN 'unknown' WHEN ratio = 0 OR ratio >= 15e-1 THEN 'ghost'
            WHEN ratio >= 11e-1 THEN 'over_withdrawal' WHEN ratio <= 5e-1 THEN 'diversion' ELSE 'none' END AS pattern
    FROM monthly_panel
)"""

LEAKAGE_ROLLUP = f"""
WITH {LATEST_REPORTS_CTE},
totals AS (
    SELECT (3 - grouping(state) - grouping(year) - grouping(commodity))::INTEGER AS depth, state, year, commodity,
        count(*) AS records, count(*) FILTER (offtake > allocation) AS over_withdrawals,
        {rounded("sum(allocation)", 3)} AS allocation, {rounded("sum(offtake)", 3)} AS offtake
    FROM (SELECT * REPLACE ({YEAR} AS year) FROM amounts)
    GROUP BY ROLLUP (state, year, commodity)
)
SELECT *, (allocation - offtake) / nullif(allocation, 0) * 100 AS leakage_pct FROM totals WHERE records > 0
"""

UNLIFTED_BALANCE = f"""
WITH {LATEST_REPORTS_CTE},
sums AS (
    SELECT state, district, commodity, month, sum(allocation - offtake) OVER so_far AS undrawn,
        count(*) OVER past_year AS month_count, sum(offtake) OVER past_year AS drawn,
        sum(allocation) OVER past_year AS assigned
    FROM amounts
    WINDOW so_far AS (PARTITION BY state, district, commodity ORDER BY month),
        past_year AS (PARTITION BY state, district, commodity ORDER BY month RANGE 11 PRECEDING)
)
SELECT state, district, commodity, month, {rounded("undrawn", 3)} AS balance, month_count::INTEGER AS trailing_months,
    {rounded("drawn", 3)} / nullif({rounded("assigned", 3)}, 0) * 100 AS trailing_offtake_pct
FROM sums
"""

GHOST_QUARTERS = f"""
WITH {LATEST_REPORTS_CTE}, kept AS (SELECT * FROM amounts WHERE allocation > 0)
SELECT c.state, c.district, c.commodity, c.month AS end_month, c.offtake AS bulk_offtake,
    a.allocation + b.allocation + c.allocation AS quarter_allocation
FROM kept c
    JOIN kept b ON (b.state, b.district, b.commodity, b.month) = (c.state, c.district, c.commodity, c.month - 1)
    JOIN kept a ON (a.state, a.district, a.commodity, a.month) = (c.state, c.district, c.commodity, c.month - 2)
WHERE c.month % 3 = 0 AND a.offtake = 0 AND b.offtake = 0 AND c.offtake / c.allocation >= 15e-1
"""

MISSING_MONTHS = f"""
WITH {LATEST_REPORTS_CTE}, {usable_cte("standing")},
gaps AS (
    SELECT state, district, commodity, month + 1 AS first_month,
        lead(month) OVER (PARTITION BY state, district, commodity ORDER BY month) - 1 AS last_month
    FROM usable
)
SELECT *, last_month - first_month + 1 AS month_count,
    (
        SELECT count(*) FROM standing s
        WHERE s.state = g.state AND s.district = g.district AND s.commodity = g.commodity
            AND s.month BETWEEN g.first_month AND g.last_month
    )::INTEGER AS filed_unusable
FROM gaps g WHERE last_month >= first_month
"""

OFFTAKE_PATTERNS = (
    f"WITH {_PATTERNS_CTE} SELECT record_id, ratio, pattern FROM patterns"
)

PATTERN_LABEL_AGREEMENT = f"""
WITH {_PATTERNS_CTE}
SELECT fraud_type, pattern, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY fraud_type) AS share_of_finding
FROM patterns WHERE fraud_type IS NOT NULL GROUP BY fraud_type, pattern
"""

TONNES_AT_STAKE = f"""
WITH {LATEST_REPORTS_CTE}, {_PATTERNS_CTE}
SELECT state, {YEAR} AS year, pattern, count(*) AS records,
    {rounded("sum(greatest(allocation - offtake, 0))", 3)} AS undrawn,
    {rounded("sum(greatest(offtake - allocation, 0))", 3)} AS overdrawn
FROM standing JOIN (SELECT record_id, pattern FROM patterns) USING (record_id)
WHERE pattern NOT IN ('none', 'unknown') GROUP BY 1, 2, 3
"""

CORRECTION_IMPACT = f"""
WITH {LATEST_REPORTS_CTE}, {usable_cte("slotted")},
originals AS (
    SELECT * FROM ratios
    QUALIFY row_number() OVER (PARTITION BY state, district, commodity, month ORDER BY reported_at, record_id) = 1
),
latest AS (SELECT ratios.*, versions FROM ratios JOIN standing USING (record_id))
SELECT state, {YEAR} AS year, count(*) AS slots, count(*) FILTER (versions > 1) AS refiled,
    count(*) FILTER (l.allocation IS DISTINCT FROM o.allocation OR l.offtake IS DISTINCT FROM o.offtake) AS corrected,
    count(*) FILTER (o.over_withdrawal > l.over_withdrawal) AS cleared,
    {rounded("sum(if(isfinite(l.offtake - o.offtake), l.offtake - o.offtake, 0))", 3)} AS offtake_change
FROM latest l JOIN originals o USING (state, district, commodity, month) GROUP BY 1, 2
"""

PEER_OUTLIERS = f"""
WITH {LATEST_REPORTS_CTE}, {usable_cte("standing")}
SELECT r.state, r.district, r.commodity, r.month, r.offtake_pct, count(*) AS peers, avg(p.offtake_pct) AS peer_mean,
    CASE WHEN min(p.offtake_pct) < max(p.offtake_pct) THEN (r.offtake_pct - peer_mean) / stddev_samp(p.offtake_pct)
        WHEN r.offtake_pct <> min(p.offtake_pct) THEN (r.offtake_pct - peer_mean) * 'inf'::DOUBLE END AS deviations
FROM ratios r JOIN ratios p ON r.state = p.state AND r.month = p.month AND r.record_id <> p.record_id
WHERE p.offtake_pct IS NOT NULL GROUP BY 1, 2, 3, 4, 5 HAVING peers > 1 AND abs(deviations) > 3
"""
