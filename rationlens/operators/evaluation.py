"""Evaluation of detectors against audit labels and of forecasters against actual offtake."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from rationlens.domain import FRAUD_TYPES
from rationlens.functions.columns import ColumnOrName, as_column
from rationlens.functions.numbers import count_below
from rationlens.operators.quantiles import exact_quantiles
from rationlens.operators.ranking import position_sums
from rationlens.session import run_concurrently
from rationlens.sources.tables import create_small_df

Name = TypeVar("Name")

ANY_FRAUD = "any"

SWEEP_SCHEMA = (
    "pct int, threshold double, flagged bigint, hits bigint, false_alarms bigint, flag_precision double, "
    "flag_recall double"
)


class RankingQuality(NamedTuple):
    """Class counts and ROC AUC. ``auc`` is None if there are no positives or no negatives."""

    positives: int
    negatives: int
    auc: float | None


def rmse(prediction: ColumnOrName = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error of predicted offtake."""
    error = as_column(prediction) - col("offtake")
    return sqrt(avg(error * error))


def select_best(metrics: Mapping[Name, float | None], highest: bool) -> Name | None:
    """Return the name with the best metric, ignoring None and NaN. Ties go to the first entry."""
    valid_metrics = {
        name: value
        for name, value in metrics.items()
        if value is not None and not math.isnan(value)
    }
    return (max if highest else min)(valid_metrics, key=valid_metrics.get, default=None)


def compute_confusion_matrix(flagged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, precision and recall per group, excluding reports without an audit label."""
    outcomes = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "false_neg": (0, 1),
        "true_neg": (0, 0),
    }
    counts = [
        count_if((col("is_anomaly") == flag) & (col("is_fraud") == label)).alias(name)
        for name, (flag, label) in outcomes.items()
    ]
    true_positives = col("true_pos")
    rates = {
        "flag_precision": try_divide(true_positives, true_positives + col("false_pos")),
        "flag_recall": try_divide(true_positives, true_positives + col("false_neg")),
    }
    return (
        flagged_df.where("is_fraud IN (0, 1)")
        .groupBy(*keys)
        .agg(*counts)
        .withColumns(rates)
    )


def sweep_thresholds(scored_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute the flagged count, precision and recall using each exact score percentile as the threshold.

    Reports are bucketed once by the number of thresholds they exceed. The counts for each threshold are then summed
    over the buckets above it.
    """
    percentiles = sorted(percentiles)
    quantiles = exact_quantiles(
        scored_df, ["anomaly_score"], [Fraction(pct, 100) for pct in percentiles]
    )
    if not quantiles:
        return create_small_df(scored_df.sparkSession, [], SWEEP_SCHEMA)
    thresholds = [quantile.value for quantile in quantiles["anomaly_score"]]
    buckets_df = scored_df.groupBy(
        count_below(thresholds, "anomaly_score").alias("exceeded")
    ).agg(
        count("*").alias("flagged"),
        count_if(col("is_fraud") == 1).alias("hits"),
        count_if(col("is_fraud") == 0).alias("false_alarms"),
    )
    above_threshold = (col("exceeded") > col("step")).cast("int")
    sweep_df = (
        buckets_df.select("*", posexplode(lit(percentiles)).alias("step", "pct"))
        .groupBy("pct", lit(thresholds)[col("step")].alias("threshold"))
        .agg(
            F.sum("hits").alias("frauds"),
            *[
                F.sum(above_threshold * col(name)).alias(name)
                for name in ("flagged", "hits", "false_alarms")
            ],
        )
    )
    rates = {
        "flag_precision": try_divide(col("hits"), col("hits") + col("false_alarms")),
        "flag_recall": try_divide("hits", "frauds"),
    }
    return sweep_df.withColumns(rates).drop("frauds")


def ranking_quality(audited: DataFrame, score: str) -> dict[str, RankingQuality]:
    """Compute the exact ROC AUC of the ``score`` column, per fraud type and overall.

    AUC is the fraction of positive (fraudulent) and negative (legitimate) pairs in which the positive scores higher,
    with ties counting as one half. Rank sums avoid a cross join: the number of negatives below a positive is its
    overall rank minus its rank among positives. To give ties half weight, each positive is ranked twice, once before
    the negatives with the same score and once after them.
    """
    fraud_codes = {
        fraud_type: code for code, fraud_type in enumerate(FRAUD_TYPES, start=2)
    }
    # ``mark`` is 0 for negatives. Positives get both signs of their fraud type code, which is 1 for unknown types.
    fraud_code = coalesce(
        *[when(col("fraud_type") == name, code) for name, code in fraud_codes.items()],
        lit(1),
    )
    signed_codes = when(col("is_fraud") == 1, array(-fraud_code, fraud_code)).when(
        col("is_fraud") == 0, lit([0])
    )
    # Salt the sort key with the source partition ID to spread skewed scores across tasks.
    entries_df = audited.select(
        score, explode(signed_codes).alias("mark"), spark_partition_id().alias("origin")
    )
    ranking_inputs = {"all": entries_df, "fraudulent": entries_df.where("mark <> 0")}
    rank_sum_jobs = {
        name: partial(position_sums, df, entries_df.columns, "mark")
        for name, df in ranking_inputs.items()
    }
    (counts, overall_rank_sums), (_, positive_rank_sums) = run_concurrently(
        audited.sparkSession, rank_sum_jobs
    ).values()

    def compute_quality(*codes: int) -> RankingQuality:
        positives = sum(counts[code] for code in codes)
        negatives = counts[0]
        rank_sum_diff = sum(
            overall_rank_sums[mark] - positive_rank_sums[mark]
            for code in codes
            for mark in (-code, code)
        )
        num_pairs = positives * negatives
        return RankingQuality(
            positives, negatives, rank_sum_diff / (2 * num_pairs) if num_pairs else None
        )

    return {name: compute_quality(code) for name, code in fraud_codes.items()} | {
        ANY_FRAUD: compute_quality(1, *fraud_codes.values())
    }
