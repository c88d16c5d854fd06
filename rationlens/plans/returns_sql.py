"""SQL equivalents of the annual returns jobs."""

from rationlens.plans.inputs_sql import (
    HOUSEHOLDS_CTE,
    LATEST_REPORTS_CTE,
    YEAR,
    number,
    rounded,
    trimmed,
)

_HEADERS_CTE = f"""
header_cells AS (
    SELECT file_id, column_no::INTEGER AS column_no, {trimmed("cell")} AS header,
        nullif(regexp_extract(cell, '([0-9]{{4}})-[0-9]{{2}}', 1), '')::INTEGER AS label
    FROM (
        SELECT file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no
        FROM annual_returns WHERE line_no = 1
    )
),
header_roles AS (
    SELECT file_id, column_no, header,
        CASE WHEN label IS NOT NULL AND contains(header, 'Offtake') THEN 'offtake'
            WHEN label IS NOT NULL AND contains(header, 'Allocation') THEN 'allocation'
            WHEN contains(header, 'States') THEN 'state' ELSE 'other' END AS role,
        CASE WHEN role IN ('offtake', 'allocation') THEN label END AS year
    FROM header_cells
),
headers AS (
    SELECT *, role <> 'other' AND row_number() OVER (PARTITION BY file_id, role, year ORDER BY column_no) = 1 AS kept
    FROM header_roles
)"""

_FIGURES_CTE = f"""{_HEADERS_CTE},
state_columns AS (SELECT file_id, column_no AS state_column FROM headers WHERE kept AND role = 'state'),
figure_columns AS (
    SELECT file_id, column_no, header, role AS measure, year
    FROM headers JOIN state_columns USING (file_id) WHERE kept AND role <> 'state'
),
body_lines AS (
    SELECT file_id, line_no, cells, cells[state_column] AS state
    FROM annual_returns JOIN state_columns USING (file_id) WHERE line_no > 1
),
data_lines AS (SELECT * FROM body_lines WHERE state NOT IN ('', 'NA') AND NOT contains(lower(state), 'total')),
figures AS (
    SELECT file_id, line_no, state, header, measure, year, {number("cells[column_no]")} AS figure
    FROM data_lines JOIN figure_columns USING (file_id)
),
long_returns AS (
    SELECT file_id, line_no, year, state,
        if(bool_or(measure = 'allocation'), max(figure) FILTER (measure = 'allocation'), 0) AS allocation,
        if(bool_or(measure = 'offtake'), max(figure) FILTER (measure = 'offtake'), 0) AS offtake
    FROM figures GROUP BY file_id, line_no, year, state
)"""

FIRST_RETURNS_CTE = f"""{_FIGURES_CTE},
first_returns AS (
    SELECT state, year, allocation, offtake, file_id, count(*) OVER (PARTITION BY state, year) AS reports
    FROM long_returns WHERE allocation > 0 AND offtake > 0
    QUALIFY row_number() OVER (PARTITION BY state, year ORDER BY file_id, line_no) = 1
)"""

STATE_YEARS_CTE = f"""{_FIGURES_CTE}, {HOUSEHOLDS_CTE},
common_years AS (
    SELECT year FROM figure_columns WHERE year IN (2017, 2018, 2019)
    GROUP BY year HAVING count(*) = 2 * (SELECT count(*) FROM state_columns)
),
first_lines AS (
    SELECT file_id, line_no FROM data_lines QUALIFY row_number() OVER (PARTITION BY state ORDER BY file_id, line_no) = 1
),
state_years AS (
    SELECT state, year, allocation, offtake, coalesce(hh_total, 50000) AS hh_total
    FROM long_returns JOIN first_lines USING (file_id, line_no) JOIN common_years USING (year)
        LEFT JOIN households USING (state)
    WHERE allocation > 0 AND offtake > 0
)"""

RETURN_HEADERS = f"WITH {_HEADERS_CTE} SELECT * FROM headers"

LONG_RETURNS = f"WITH {_FIGURES_CTE} SELECT * FROM long_returns"

FIRST_RETURN_PER_STATE_YEAR = f"WITH {FIRST_RETURNS_CTE} SELECT * FROM first_returns"

PREPARED_STATE_YEARS = f"WITH {STATE_YEARS_CTE} SELECT * FROM state_years"

RETURN_CONFLICTS = f"""
WITH {_FIGURES_CTE}
SELECT lower({trimmed("state")}) AS state_key, year, measure, count(*) AS figures, count(DISTINCT file_id) AS files,
    min(figure) AS lowest, max(figure) AS highest, first(figure ORDER BY file_id, line_no) AS first_figure
FROM figures WHERE figure IS NOT NULL AND NOT contains(lower(header), 'upto')
GROUP BY 1, 2, 3 HAVING {rounded("max(figure) - min(figure)", 3)} > 1e-2
"""

RETURN_TOTAL_CHECKS = f"""
WITH {_FIGURES_CTE},
labelled AS (
    SELECT *, lower({trimmed("state")}) IN ('total', 'grand total') AS is_total
    FROM body_lines WHERE {trimmed("state")} <> ''
),
cell_values AS (
    SELECT file_id, year, measure, line_no, is_total, {number("cells[column_no]")} AS figure
    FROM figure_columns LEFT JOIN labelled USING (file_id)
),
sums AS (
    SELECT file_id, year, measure, coalesce(sum(figure ORDER BY line_no) FILTER (NOT is_total), 0) AS line_sum,
        count(*) FILTER (NOT is_total AND figure IS NULL) AS missing,
        first(figure ORDER BY line_no DESC) FILTER (is_total) AS stated
    FROM cell_values GROUP BY file_id, year, measure
)
SELECT *, {rounded("stated - line_sum", 3)} AS difference FROM sums
"""

PANEL_RETURNS_RECONCILIATION = f"""
WITH {FIRST_RETURNS_CTE}, {LATEST_REPORTS_CTE},
panel AS (
    SELECT state, {YEAR} AS year, sum(allocation) AS panel_allocation, sum(offtake) AS panel_offtake
    FROM amounts GROUP BY 1, 2
)
SELECT state, year, panel_allocation, panel_offtake, allocation AS return_allocation, offtake AS return_offtake,
    panel_offtake / offtake AS coverage
FROM panel FULL JOIN first_returns USING (state, year)
"""
