"""Reference SQL for the monthly state totals after all reports have been processed."""

from rationlens.plans.inputs_sql import LATEST_REPORTS_CTE, rounded

CURRENT_TOTALS = f"""
WITH {LATEST_REPORTS_CTE}
SELECT s.state, s.month, count(*) AS slots, count(a.record_id) AS counted_slots,
    {rounded("coalesce(sum(a.allocation), 0)", 3)} AS allocation, {rounded("coalesce(sum(a.offtake), 0)", 3)} AS offtake
FROM standing s LEFT JOIN amounts a ON a.record_id = s.record_id GROUP BY 1, 2
"""
