"""Aggregate allocation, offtake and leakage by state, year and commodity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nanvl,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from rationlens.domain import AMOUNT_COLUMNS, REPORT_ORDER_COLUMNS, FRAUD_TYPES
from rationlens.functions.calendar import year_from_month
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.numbers import (
    INFINITY,
    all_finite,
    finite_or_null,
    round_half_even,
)
from rationlens.functions.ratios import is_overdrawn
from rationlens.operators.joins import join_lookup
from rationlens.operators.panel import (
    get_keyed_reports,
    get_latest_reports,
    with_trimmed,
)
from rationlens.operators.patterns import with_pattern
from rationlens.operators.quantiles import SKETCH_ACCURACY
from rationlens.sources.scratch import materialize

# Distinct counts use 2^14 HyperLogLog registers, for a standard error of 0.8%.
SKETCH_BITS = 14

_SEGMENT_KEYS = ("state", "year", "commodity")


def rollup_totals(amounts: DataFrame) -> DataFrame:
    """Roll up totals by state, year and commodity. ``depth`` is the number of keys each row is grouped by."""
    segment_totals = (
        amounts.withColumn("year", year_from_month("month"))
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            count("*").alias("records"),
            count_if(is_overdrawn()).alias("over_withdrawals"),
            *[F.sum(amount).alias(amount) for amount in AMOUNT_COLUMNS],
        )
    )
    totals = segment_totals.rollup(*_SEGMENT_KEYS).agg(
        (len(_SEGMENT_KEYS) - bit_count(grouping_id())).alias("depth"),
        F.sum("records").alias("records"),
        F.sum("over_withdrawals").alias("over_withdrawals"),
        *[round_half_even(F.sum(amount), 3).alias(amount) for amount in AMOUNT_COLUMNS],
    )
    leakage_pct = (
        try_divide(col("allocation") - col("offtake"), col("allocation")) * 100
    )
    return totals.select(
        "depth",
        *_SEGMENT_KEYS,
        "records",
        "over_withdrawals",
        *AMOUNT_COLUMNS,
        leakage_pct.alias("leakage_pct"),
    )


def reconcile_state_totals(amounts: DataFrame, state_years: DataFrame) -> DataFrame:
    """Sum monthly district amounts by state and year and compare them with each state's reported annual totals."""
    panel_totals = amounts.groupBy("state", year_from_month("month").alias("year")).agg(
        *[F.sum(amount).alias(f"panel_{amount}") for amount in AMOUNT_COLUMNS]
    )
    reported_totals = state_years.select(
        "state",
        "year",
        *[col(amount).alias(f"return_{amount}") for amount in AMOUNT_COLUMNS],
    )
    joined_df = panel_totals.join(reported_totals, ["state", "year"], "full")
    return joined_df.withColumn(
        "coverage", try_divide("panel_offtake", "return_offtake")
    )


def sum_tonnes_by_pattern(amounts: DataFrame) -> DataFrame:
    """Count reports and sum undrawn and overdrawn tonnes by state, year and fraud pattern."""
    shortfall = col("allocation") - col("offtake")
    suspicious_df = with_pattern(amounts).where(col("pattern").isin(*FRAUD_TYPES))
    return suspicious_df.groupBy(
        "state", year_from_month("month").alias("year"), "pattern"
    ).agg(
        count("*").alias("records"),
        round_half_even(F.sum(greatest(shortfall, lit(0.0))), 3).alias("undrawn"),
        round_half_even(F.sum(greatest(-shortfall, lit(0.0))), 3).alias("overdrawn"),
    )


def summarize_corrections(reports: DataFrame) -> DataFrame:
    """Summarize changes between the first and latest report of each series-month, by state and year.

    A series-month is ``corrected`` if its allocation or offtake changed, and ``cleared`` if it is no longer an
    over-withdrawal. ``offtake_change`` is the sum of the finite offtake differences.
    """
    first_report = F.min(struct(*REPORT_ORDER_COLUMNS, *AMOUNT_COLUMNS)).alias("first")
    latest_reports = get_latest_reports(
        reports, AMOUNT_COLUMNS, first_report, count("*").alias("versions")
    )
    is_unchanged = expr("allocation <=> first.allocation AND offtake <=> first.offtake")
    offtake_change = coalesce(
        finite_or_null(col("offtake") - col("first.offtake")), lit(0.0)
    )
    return latest_reports.groupBy("state", year_from_month("month").alias("year")).agg(
        count("*").alias("slots"),
        count_if(col("versions") > 1).alias("refiled"),
        count_if(~is_unchanged).alias("corrected"),
        count_if(
            is_overdrawn("first.allocation", "first.offtake") & ~is_overdrawn()
        ).alias("cleared"),
        round_half_even(F.sum(offtake_change), 3).alias("offtake_change"),
    )


def with_peer_deviation(reports: DataFrame) -> DataFrame:
    """Add ``deviations``, the leave-one-out z-score of each row's ``offtake_pct``, with ``peers`` and ``peer_mean``.

    Peers are the other rows with the same state and month. If they have zero variance, any different value gets an
    infinite z-score. With fewer than two peers, the z-score is null. ``reports`` is read three times.
    """
    keys = ["state", "month"]
    offtake_pct = col("offtake_pct")
    sort_key = struct("offtake_pct", "district", "commodity")
    extremes = materialize(
        reports.groupBy(keys).agg(
            F.min(sort_key).alias("lowest"), F.max(sort_key).alias("highest")
        ),
        "extremes",
    )
    reports_with_extremes = join_lookup(reports, extremes, keys)

    def compute_moments(condition: Column) -> Column:
        filtered_pct = when(condition, offtake_pct)
        sum_squared_deviations = var_pop(filtered_pct) * count(filtered_pct)
        return struct(
            avg(filtered_pct).alias("mean"), sum_squared_deviations.alias("squares")
        )

    # Subtracting an extreme outlier from the group's moments would cause catastrophic cancellation, so peer moments
    # are computed directly for the minimum and maximum rows.
    group_stats = reports_with_extremes.groupBy(keys).agg(
        (count("*") - 1).alias("peers"),
        compute_moments(lit(True)).alias("all"),
        *[
            compute_moments(sort_key != col(extreme)).alias(f"without_{extreme}")
            for extreme in ("lowest", "highest")
        ],
    )
    group_delta = offtake_pct - col("all.mean")
    peer_count = col("peers")
    adjusted_moments = struct(
        (col("all.mean") - try_divide(group_delta, peer_count)).alias("mean"),
        (
            col("all.squares")
            - try_divide(group_delta**2 * (peer_count + 1), peer_count)
        ).alias("squares"),
    )
    direct_moments = [
        when(sort_key == col(extreme), col(f"without_{extreme}"))
        for extreme in ("lowest", "highest")
    ]
    joined_df = join_lookup(
        reports_with_extremes, materialize(group_stats, "peers"), keys
    )
    peer_stats_df = with_computed_columns(
        joined_df, {"others": coalesce(*direct_moments, adjusted_moments)}
    )

    peer_delta = offtake_pct - col("others.mean")
    peer_stddev = sqrt(try_divide("others.squares", peer_count - 1))
    raw_z_score = when(peer_stddev > 0, peer_delta / peer_stddev).when(
        peer_stddev == 0, peer_delta * INFINITY
    )
    is_constant_group = col("lowest.offtake_pct") == col("highest.offtake_pct")
    z_score = when(is_constant_group & (peer_count > 1), 0.0).otherwise(
        nanvl(raw_z_score, lit(None))
    )
    peer_mean = col("others.mean").alias("peer_mean")
    return peer_stats_df.select(
        *reports.columns, "peers", peer_mean, z_score.alias("deviations")
    )


def estimate_leakage_percentiles(usable_reports: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of leakage by state, commodity and year."""
    cleaned_df = with_trimmed(
        usable_reports.dropna(subset=["state", "commodity"]), "state", "commodity"
    )
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        "leakage_pct", list(percentiles.values()), SKETCH_ACCURACY
    )
    return cleaned_df.groupBy(
        "state", "commodity", year_from_month("month").alias("year")
    ).agg(
        count("*").alias("records"),
        *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
    )


def count_overdrawing_districts(reports: DataFrame) -> DataFrame:
    """Estimate the number of distinct districts with an over-withdrawal per month and trailing 12-month window.

    The reports are scanned once to build a HyperLogLog sketch per month. Trailing counts use unions of those sketches.
    """
    monthly_sketches = (
        get_keyed_reports(reports.where(all_finite(AMOUNT_COLUMNS) & is_overdrawn()))
        .groupBy(col("month").alias("own_month"))
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg(xxhash64("state", "district"), SKETCH_BITS).alias("sketch"),
        )
    )
    exploded_df = monthly_sketches.withColumn(
        "month", explode(sequence("own_month", col("own_month") + 11))
    )
    is_source_month = col("month") == col("own_month")
    rolling_counts = exploded_df.groupBy("month").agg(
        F.max(when(is_source_month, col("reports"))).alias("reports"),
        F.max(when(is_source_month, hll_sketch_estimate("sketch"))).alias("districts"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("districts_12m"),
    )
    return rolling_counts.where("reports IS NOT NULL")
