"""Drift monitoring and retraining of the served models as new months of data arrive.

The months after the training cutoff are reviewed period by period. If a feature has drifted from the reference
window, challenger models are trained on the recent months. Each replaces the served model only if it performs
better on a validation set held out from the end of the period. The period is then scored with the selected models.

Under the job's root, ``served`` is the model directory for downstream jobs, ``versions`` holds every model version
ever served, ``reviews`` one metadata file per review, and ``results`` the scored reports partitioned by period.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import partial, reduce
from itertools import groupby, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when

from rationlens.domain import FEATURE_COLUMNS, LAST_MONTH, SEED, TRAINING_CUTOFF
from rationlens.functions.calendar import is_valid_month, in_month_range, period_index
from rationlens.models.blocks import ROWS_PER_TASK
from rationlens.models.clustering import (
    KMEANS,
    Clusterer,
    compare_costs,
    fit_with_scaling,
)
from rationlens.models.forecasting import (
    RANDOM_FOREST,
    Forecaster,
    compare_errors,
    fit_forecasters,
)
from rationlens.models.store import save_model_by_role, load_clusterer, load_forecaster
from rationlens.operators.drift import build_monthly_profile
from rationlens.operators.evaluation import select_best, rmse
from rationlens.operators.flagging import (
    THRESHOLD_RANK_ERROR,
    flag_above_threshold,
    compute_score_threshold,
)
from rationlens.operators.reports import risk_aggregates
from rationlens.plans.inputs import load_served_models, load_usable_reports
from rationlens.plans.scoring import RESULT_COLUMNS
from rationlens.session import run_concurrently
from rationlens.sources import files
from rationlens.sources.scratch import materialize, new_scratch_path
from rationlens.sources.sinks import replace_partitions
from rationlens.sources.tables import create_small_df

logger = logging.getLogger(__name__)

# By convention, a population stability index (PSI) above this value indicates significant drift.
PSI_THRESHOLD = 0.25

RECENT_MONTHS = 60
VALIDATION_MONTHS = 3

# Number of cached training rows per core needed to keep the Spark cluster fully utilised.
CACHED_PER_CORE = 3 * ROWS_PER_TASK

INITIAL_VERSION = "initial"
OUT_OF_RANGE_MONTHS = range(LAST_MONTH + 1, 2**31)

REVIEWS_SCHEMA = (
    "period int, first_month int, last_month int, drifted_feature string, psi double, served_cost double, "
    "challenger_cost double, served_rmse double, challenger_rmse double, clusterer string, forecaster string, "
    "threshold double, known_from int, known_until int"
)
RESULTS_SCHEMA = "period int, offtake double, prediction double, anomaly_score double, is_anomaly int"


@dataclass(frozen=True)
class ReviewMetrics:
    """Drift and validation metrics for one period. Costs and RMSEs are None unless challengers were evaluated."""

    drifted_feature: str | None = None
    psi: float | None = None
    served_cost: float | None = None
    challenger_cost: float | None = None
    served_rmse: float | None = None
    challenger_rmse: float | None = None


@dataclass(frozen=True)
class ServingState:
    """The served model versions, their anomaly threshold, and the reference window for drift detection."""

    clusterer: str
    forecaster: str
    threshold: float | None
    known_from: int
    known_until: int


Review = tuple[ReviewMetrics, ServingState]


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    root: str | None = None,
    cutoff: int = TRAINING_CUTOFF,
    period_months: int = 12,
    recent_months: int = RECENT_MONTHS,
    judging_months: int = VALIDATION_MONTHS,
    psi_limit: float = PSI_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Detect drift in new months, retrain, promote better models and rescore; return one row per period.

    The initial models are loaded from ``models``. A period is reviewed once its last month has arrived, regardless of
    row count. Challengers are trained on the ``recent_months`` up to its end, holding out the last ``judging_months``.

    Reruns with the same ``root`` reuse a review unless late reports arrive for that period or an earlier one, so
    incremental runs match a single full run. Reports with months beyond the calendar form a final period, which is
    scored with the latest models and never reviewed.
    """
    if not 0 < judging_months < recent_months:
        raise ValueError(
            "The judging months must be some, but not all, of the recent months."
        )
    starts = range(cutoff + 1, LAST_MONTH + 1, period_months)
    month_ranges = [
        *(range(start, min(start + period_months, LAST_MONTH + 1)) for start in starts),
        OUT_OF_RANGE_MONTHS,
    ]
    period_col = when(
        is_valid_month("month"), period_index("month", cutoff, period_months)
    ).otherwise(len(month_ranges))
    reports = (
        load_usable_reports(spark, data_dir)
        .where("month >= 1")
        .withColumn("period", period_col)
    )
    counts = dict(
        reports.groupBy(least("month", lit(OUT_OF_RANGE_MONTHS.start)))
        .count()
        .collect()
    )
    root = root or new_scratch_path(spark, "retraining")
    monitor = _Monitor(
        spark,
        reports,
        counts,
        dict(enumerate(month_ranges, 1)),
        root,
        recent_months,
        judging_months,
        seed,
    )

    reviews = monitor.stored_reviews() or [
        monitor.take_into_service(models or data_dir, cutoff)
    ]
    monitor = monitor.narrowed_for(len(reviews), reviews[-1][1])
    reviews += monitor.review_from(len(reviews), reviews[-1][1], psi_limit)
    _, latest_state = reviews[-1]
    monitor.publish(latest_state)

    # An incomplete period is scored but not reviewed.
    reviews_by_period = dict(enumerate(reviews))
    outcomes = {
        period: reviews_by_period.get(period, (ReviewMetrics(), latest_state))
        for period in monitor.begun()
    }
    results = monitor.score(
        {period: service for period, (_, service) in outcomes.items()}
    )
    summary = results.groupBy("period").agg(
        *risk_aggregates(), rmse().alias("forecast_rmse")
    )
    rows = [
        (
            period,
            monitor.periods[period][0],
            monitor.periods[period][-1],
            *astuple(metrics),
            *astuple(service),
        )
        for period, (metrics, service) in outcomes.items()
    ]
    return (
        create_small_df(spark, rows, REVIEWS_SCHEMA)
        .join(summary, "period", "left")
        .fillna(0, ["records", "anomalies"])
    )


@dataclass(frozen=True)
class _Monitor:
    """Implements the steps of ``retrain_on_drift``, given monthly report ``counts`` and each period's month range.

    Reports in the ``copied`` month range are read from the materialized DataFrame ``copy``.
    """

    spark: SparkSession
    reports: DataFrame
    counts: Mapping[int, int]
    periods: dict[int, range]
    root: str
    recent_months: int
    judging_months: int
    seed: int
    copy: DataFrame | None = None
    copied: range = range(0)

    def begun(self) -> list[int]:
        latest_month = self._last_arrived_month()
        return [
            period
            for period, months in self.periods.items()
            if months[0] <= latest_month or self._records(months)
        ]

    def stored_reviews(self) -> list[Review]:
        """Load saved reviews, stopping at the first one invalidated by late data. Period 0 is the initial deployment."""
        reviews = []
        while metadata := files.read_metadata(
            self.spark, f"{self.root}/reviews/{len(reviews)}.json"
        ):
            if metadata["records"] != self._records_through(len(reviews)):
                logger.info(
                    "Period %d or one before it has gained reports, and is reviewed again.",
                    len(reviews),
                )
                break
            reviews.append(
                (
                    ReviewMetrics(**metadata["findings"]),
                    ServingState(**metadata["service"]),
                )
            )
        return reviews

    def take_into_service(self, models: str, cutoff: int) -> Review:
        """Register the given models as the initial version, with a threshold computed on the months up to the cutoff."""
        clusterer, forecaster = load_served_models(self.spark, models)
        for model in (clusterer, forecaster):
            save_model_by_role(self.spark, model, self._folder(INITIAL_VERSION))
        service = ServingState(
            INITIAL_VERSION,
            INITIAL_VERSION,
            self._threshold(clusterer, range(1, cutoff + 1)),
            1,
            cutoff,
        )
        self._store_review(0, ReviewMetrics(), service)
        return ReviewMetrics(), service

    def narrowed_for(self, first_period: int, service: ServingState) -> "_Monitor":
        """Return a monitor with the input of pending reviews and their scoring materialized, sorted for data skipping."""
        if not self._due(first_period):
            return self
        months = range(
            min(service.known_from, self._recent(first_period).start),
            OUT_OF_RANGE_MONTHS.stop,
        )
        columns = (
            "record_id",
            "state",
            "district",
            "month",
            "period",
            "hh_count",
            *FEATURE_COLUMNS,
        )
        recent_reports = (
            self._reports_of(months).select(*columns).sortWithinPartitions("month")
        )
        return replace(
            self, copy=materialize(recent_reports, "recent_reports"), copied=months
        )

    def review_from(
        self, first_period: int, service: ServingState, psi_limit: float
    ) -> list[Review]:
        """Review the complete periods from ``first_period`` onwards, fitting all challengers before evaluating any."""
        if not (pending_periods := self._due(first_period)):
            return []
        drift_metrics, retrain_periods = self._watch(
            pending_periods, service, psi_limit
        )
        challengers = self._fit_challengers(retrain_periods, service)
        reviews = []
        for period, metrics in drift_metrics.items():
            if period in challengers:
                metrics, service = self._hold_contest(
                    period, metrics, service, *challengers[period]
                )
            self._store_review(period, metrics, service)
            reviews.append((metrics, service))
        return reviews

    def publish(self, service: ServingState) -> None:
        for model in self._models(service):
            save_model_by_role(self.spark, model, f"{self.root}/served")

    def score(self, serving_states: dict[int, ServingState]) -> DataFrame:
        """Overwrite the partitions of periods whose reports or models have changed, and return all results."""
        path = f"{self.root}/results"
        manifest = {
            str(period): {
                "records": self._records(self.periods[period]),
                "known_records": self._records(range(1, service.known_until + 1)),
                **asdict(service),
            }
            for period, service in serving_states.items()
        }
        previous_manifest = (
            files.read_metadata(self.spark, f"{path}/_scored.json") or {}
        )
        stale = [
            period
            for period in serving_states
            if previous_manifest.get(str(period)) != manifest[str(period)]
        ]
        result_dfs = [
            self._results(service, list(periods))
            for service, periods in groupby(stale, key=serving_states.get)
        ]
        if result_dfs:
            replace_partitions(reduce(DataFrame.union, result_dfs), path, "period")
        files.write_note(self.spark, f"{path}/_scored.json", manifest)
        return self.spark.read.schema(RESULTS_SCHEMA).parquet(path)

    def _due(self, first_period: int) -> list[int]:
        latest_month = self._last_arrived_month()
        return [
            period
            for period, months in self.periods.items()
            if period >= first_period and months[-1] <= latest_month
        ]

    def _watch(
        self, periods: Sequence[int], service: ServingState, psi_limit: float
    ) -> tuple[dict[int, ReviewMetrics], list[int]]:
        """Return the drift metrics of each period, and the periods that trigger retraining.

        Retraining resets the reference window to the recent months, whether or not a challenger is promoted. If the
        reference window has no reports, the next non-empty period also triggers retraining.
        """
        reference_months = range(service.known_from, service.known_until + 1)
        profiles = {}
        drift_metrics = dict.fromkeys(periods, ReviewMetrics())
        retrain_periods = []
        for period in filter(
            lambda period: self._records(self.periods[period]), periods
        ):
            if self._records(reference_months):
                if reference_months not in profiles:
                    profiles[reference_months] = build_monthly_profile(
                        self._reports_of(range(reference_months.start, LAST_MONTH + 1)),
                        reference_months,
                    )
                drift_metrics[period] = ReviewMetrics(
                    *profiles[reference_months].worst_drift(self.periods[period])
                )
            psi = drift_metrics[period].psi
            if (psi is None or psi > psi_limit) and self._records(
                self._learning_months(period)
            ):
                logger.info(
                    "The reports up to month %d call for a contest.",
                    self.periods[period][-1],
                )
                retrain_periods.append(period)
                reference_months = self._recent(period)
        return drift_metrics, retrain_periods

    def _fit_challengers(
        self, periods: Sequence[int], service: ServingState
    ) -> dict[int, tuple[Clusterer, Forecaster]]:
        """Fit challengers for each period, reusing the served feature scaling so that scores stay comparable.

        Each fit caches its training data, so concurrency is limited to what is needed to saturate the cores.
        """
        served_clusterer, _ = self._models(service)

        def fit(period: int, kind: str) -> Clusterer | Forecaster:
            months = self._learning_months(period)
            train_df = self._reports_of(months)
            if kind == RANDOM_FOREST:
                return fit_forecasters(train_df, [kind], self.seed).models[kind]
            candidate = {kind: (kind, max(2, len(served_clusterer.centers)))}
            return fit_with_scaling(
                train_df,
                self._records(months),
                served_clusterer.scaling,
                candidate,
                self.seed,
            )[kind]

        max_rows = max(
            (self._records(self._learning_months(period)) for period in periods),
            default=1,
        )
        batch_size, fitted = (
            math.ceil(
                CACHED_PER_CORE * self.spark.sparkContext.defaultParallelism / max_rows
            ),
            {},
        )
        for start in range(0, len(periods), batch_size):
            task_keys = product(
                periods[start : start + batch_size], (KMEANS, RANDOM_FOREST)
            )
            fitted |= run_concurrently(
                self.spark, {key: partial(fit, *key) for key in task_keys}
            )
        return {
            period: (fitted[period, KMEANS], fitted[period, RANDOM_FOREST])
            for period in periods
        }

    def _hold_contest(
        self,
        period: int,
        findings: ReviewMetrics,
        service: ServingState,
        clusterer: Clusterer,
        forecaster: Forecaster,
    ) -> Review:
        """Evaluate the challengers against the served models, and promote each one that is strictly better.

        Clusterers are compared by their sum of squared scores. The silhouette score is unsuitable: it can stay high
        even when all reports drift far from the centroids and are therefore flagged.
        """
        recent_window = self._recent(period)
        validation_df = self._reports_of(recent_window[-self.judging_months :])
        served_clusterer, served_forecaster = self._models(service)
        tasks = {
            "clusterers": partial(
                compare_costs,
                validation_df,
                {"served": served_clusterer, "challenger": clusterer},
            ),
            "forecasters": partial(
                compare_errors,
                validation_df,
                {"served": served_forecaster, "challenger": forecaster},
            ),
        }
        costs, (_, errors) = run_concurrently(self.spark, tasks).values()

        version = f"month_{recent_window[-1]}"
        service = replace(
            service, known_from=recent_window[0], known_until=recent_window[-1]
        )
        if select_best(costs, highest=False) == "challenger":
            save_model_by_role(self.spark, clusterer, self._folder(version))
            service = replace(
                service,
                clusterer=version,
                threshold=self._threshold(clusterer, recent_window),
            )
        if select_best(errors, highest=False) == "challenger":
            save_model_by_role(self.spark, forecaster, self._folder(version))
            service = replace(service, forecaster=version)
        return (
            ReviewMetrics(
                findings.drifted_feature,
                findings.psi,
                *costs.values(),
                *errors.values(),
            ),
            service,
        )

    def _store_review(
        self, period: int, findings: ReviewMetrics, service: ServingState
    ) -> None:
        metadata = {
            "records": self._records_through(period),
            "findings": asdict(findings),
            "service": asdict(service),
        }
        files.write_note(self.spark, f"{self.root}/reviews/{period}.json", metadata)

    def _results(self, service: ServingState, periods: Sequence[int]) -> DataFrame:
        clusterer, forecaster = self._models(service)
        reports = self._reports_of(
            range(self.periods[periods[0]].start, self.periods[periods[-1]].stop)
        )
        flagged = flag_above_threshold(
            clusterer.score(reports.where(col("period").isin(periods))),
            service.threshold,
        )
        return forecaster.predict(flagged).select(*RESULT_COLUMNS, "offtake", "period")

    def _threshold(self, clusterer: Clusterer, months: range) -> float | None:
        return compute_score_threshold(
            clusterer.score(self._reports_of(months)), rank_error=THRESHOLD_RANK_ERROR
        )

    def _last_arrived_month(self) -> int:
        return max((month for month in self.counts if month <= LAST_MONTH), default=0)

    def _records(self, months: range) -> int:
        return sum(count for month, count in self.counts.items() if month in months)

    def _records_through(self, period: int) -> int:
        return self._records(range(1, self.periods[period + 1].start))

    def _recent(self, period: int) -> range:
        return range(1, self.periods[period].stop)[-self.recent_months :]

    def _learning_months(self, period: int) -> range:
        return self._recent(period)[: -self.judging_months]

    def _reports_of(self, months: range) -> DataFrame:
        is_materialized = (
            months.start in self.copied and months.stop <= self.copied.stop
        )
        return (self.copy if is_materialized else self.reports).where(
            in_month_range(months)
        )

    def _models(self, service: ServingState) -> tuple[Clusterer, Forecaster]:
        clusterer = load_clusterer(self.spark, self._folder(service.clusterer))
        return clusterer, load_forecaster(self.spark, self._folder(service.forecaster))

    def _folder(self, version: str) -> str:
        return f"{self.root}/versions/{version}"
