"""Flag anomalies by applying thresholds to anomaly scores."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from rationlens.domain import ANOMALY_QUANTILE
from rationlens.operators.joins import join_lookup
from rationlens.operators.quantiles import exact_group_quantile, exact_quantile

# Relative rank error allowed for the threshold in routine scoring. A single pass almost always meets this tolerance.
THRESHOLD_RANK_ERROR = 0.005


def compute_score_threshold(
    scored_df: DataFrame, quantile: Fraction = ANOMALY_QUANTILE, rank_error: float = 0.0
) -> float | None:
    """Return the score above which a report is an anomaly, or None if there are no scores."""
    return exact_quantile(scored_df, "anomaly_score", quantile, rank_error)


def flag_above_threshold(scored_df: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``threshold`` and ``is_anomaly``, which is 1 for scores strictly above it. A None threshold flags nothing."""
    return scored_df.withColumn("threshold", lit(threshold).cast("double")).withColumn(
        "is_anomaly", _above_threshold()
    )


def flag_above_quantile(
    scored_df: DataFrame, quantile: Fraction = ANOMALY_QUANTILE, rank_error: float = 0.0
) -> DataFrame:
    """Flag reports whose score exceeds the given quantile of all input scores."""
    return flag_above_threshold(
        scored_df, compute_score_threshold(scored_df, quantile, rank_error)
    )


def compute_state_thresholds(
    scored_df: DataFrame, quantile: Fraction = ANOMALY_QUANTILE
) -> DataFrame:
    """Compute the exact ``threshold`` for each state. Reports with a null state form one group."""
    return exact_group_quantile(
        scored_df, ["state"], "anomaly_score", quantile
    ).withColumnRenamed("quantile", "threshold")


def flag_by_state(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Flag reports using the output of ``compute_state_thresholds``. The flag is null if a state has no threshold."""
    is_anomaly = when(col("threshold").isNotNull(), _above_threshold())
    return join_lookup(scored_df, thresholds, ["state"], "left").withColumn(
        "is_anomaly", is_anomaly
    )


def _above_threshold() -> Column:
    return when(col("anomaly_score") > col("threshold"), 1).otherwise(0)
