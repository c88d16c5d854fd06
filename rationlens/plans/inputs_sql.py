"""Shared CTEs and expressions for the jobs' reference queries, in DuckDB SQL.

The queries read the input tables as views with the same names. They favour being easy to verify over being fast,
and deliberately share no code or constants with the jobs that are tested against them.
"""

FEATURES = (
    "allocation",
    "offtake",
    "leakage_pct",
    "offtake_pct",
    "per_hh_offtake",
    "price_index",
    "rainfall",
    "transport_cost",
    "storage_loss",
)

YEAR = "(2019 + floor((month - 1) / 12))::INTEGER"


def format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(f=feature) for feature in FEATURES)


def trimmed(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10) || chr(160))"


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def number(expr: str) -> str:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed = finite_or_null(f"try_cast({trimmed(expr)} AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({trimmed(expr)}, '{decimal_pattern}') THEN {parsed} END)"


def rounded(expr: str, decimals: int) -> str:
    scaled = f"(({expr}) * 1e{decimals})"
    nearest = f"CASE WHEN abs({scaled} - trunc({scaled})) = 0.5 THEN 2 * round({scaled} / 2) ELSE round({scaled}) END"
    return f"(({nearest}) / 1e{decimals})"


def usable_cte(source: str = "monthly_panel") -> str:
    """Build the CTEs ``ratios`` (``source`` with ratio columns) and ``usable`` (rows that are valid model inputs)."""
    return f"""
ratios AS (
    SELECT *,
        CASE WHEN isfinite(allocation) AND isfinite(offtake) AND allocation <> 0
            THEN {finite_or_null(rounded("(allocation - offtake) / allocation * 100", 2))} END AS leakage_pct,
        CASE WHEN isfinite(allocation) AND isfinite(offtake) AND allocation <> 0
            THEN {finite_or_null(rounded("offtake / allocation * 100", 2))} END AS offtake_pct,
        CASE WHEN isfinite(offtake) AND hh_count <> 0
            THEN {finite_or_null(rounded("offtake / hh_count * 1000", 4))} END AS per_hh_offtake,
        coalesce(offtake > allocation AND NOT isnan(offtake) AND NOT isnan(allocation), false)::INTEGER
            AS over_withdrawal
    FROM {source}
),
usable AS (
    SELECT * FROM ratios WHERE month IS NOT NULL AND hh_count IS NOT NULL AND {format_per_feature("isfinite({f})", " AND ")}
)"""


def selections_cte(source: str) -> str:
    """Build the ``selections`` CTE: the rows of ``source`` labelled with 'All' and again with their trimmed state."""
    return f"""
selections AS (
    SELECT 'All' AS selection, * FROM {source}
    UNION ALL
    SELECT {trimmed("state")}, * FROM {source} WHERE {trimmed("state")} <> 'All'
)"""


def quantile(expr: str, percent: int | str) -> str:
    """Build a nearest-rank percentile aggregate: the value at ascending rank ceil(percent * n / 100)."""
    return f"list({expr} ORDER BY {expr})[({percent} * count(*) + 99) // 100]"


LATEST_REPORTS_CTE = f"""
slotted AS (
    SELECT * FROM (
        SELECT * REPLACE (
            {trimmed("state")} AS state, {trimmed("district")} AS district, {trimmed("commodity")} AS commodity
        )
        FROM monthly_panel
    )
    WHERE state <> '' AND district <> '' AND commodity <> '' AND month BETWEEN 1 AND 180
),
standing AS (
    SELECT *, count(*) OVER (PARTITION BY state, district, commodity, month) AS versions
    FROM slotted
    QUALIFY row_number() OVER (
        PARTITION BY state, district, commodity, month ORDER BY reported_at DESC, record_id DESC
    ) = 1
),
amounts AS (SELECT * FROM standing WHERE isfinite(allocation) AND isfinite(offtake))"""

SCALED_CTE = f"""
divisors AS (SELECT {format_per_feature("max(divisor) FILTER (feature = '{f}') AS divisor_{f}")} FROM saved_scales),
scaled AS (
    SELECT *, {format_per_feature("CASE WHEN divisor_{f} = 0 THEN 0 ELSE {f} / divisor_{f} END AS scaled_{f}")}
    FROM usable, divisors
)"""

SQUARED_DISTANCE = format_per_feature(
    "(scaled_{f} - c.{f}) * (scaled_{f} - c.{f})", " + "
)

SCORED_CTE = f"""{SCALED_CTE},
model_scores AS (
    SELECT record_id, model_name, cluster_no AS cluster, sqrt({SQUARED_DISTANCE}) AS anomaly_score
    FROM scaled, saved_centers c
    QUALIFY row_number() OVER (PARTITION BY record_id, model_name ORDER BY anomaly_score, cluster_no) = 1
),
scored AS (SELECT * FROM scaled JOIN model_scores USING (record_id) WHERE model_name = 'current')"""

FLAGGED_CTE = f"""{SCORED_CTE},
flagged AS (
    SELECT *, (anomaly_score > threshold)::INTEGER AS is_anomaly
    FROM scored, (SELECT {quantile("anomaly_score", 95)} AS threshold FROM scored)
)"""

# Requires WITH RECURSIVE.
PREDICTIONS_CTE = """
walk AS (
    SELECT record_id, month, hh_count, price_index, rainfall, t.* FROM usable, saved_trees t WHERE node_no = 1
    UNION ALL
    SELECT record_id, month, hh_count, price_index, rainfall, t.*
    FROM walk w JOIN saved_trees t ON t.model_name = w.model_name AND t.tree_no = w.tree_no
        AND t.node_no = 2 * w.node_no + CASE WHEN (
            CASE w.feature WHEN 'month' THEN month WHEN 'hh_count' THEN hh_count
                WHEN 'price_index' THEN price_index WHEN 'rainfall' THEN rainfall END
        ) <= w.threshold THEN 0 ELSE 1 END
    WHERE w.feature IS NOT NULL
),
model_predictions AS (
    SELECT record_id, model_name, sum(weight * node_value) AS prediction FROM walk WHERE feature IS NULL GROUP BY ALL
),
predictions AS (SELECT record_id, prediction FROM model_predictions WHERE model_name = 'current'),
forecast AS (SELECT * FROM usable JOIN predictions USING (record_id) WHERE month > 80)"""

HOUSEHOLDS_CTE = f"""
households AS (
    SELECT c1 AS state, {number("c4")} + {number("c5")} AS hh_total
    FROM household_sheet
    WHERE row_no > 4
    QUALIFY row_number() OVER (PARTITION BY c1 ORDER BY row_no) = 1
)"""
