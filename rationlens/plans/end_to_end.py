"""Resumable end-to-end pipeline: publish, train, score and report."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rationlens.operators.flagging import THRESHOLD_RANK_ERROR
from rationlens.operators.panel import get_usable_reports, with_trimmed
from rationlens.operators.reports import build_overview
from rationlens.plans.inputs import load_served_models
from rationlens.plans.panel import PUBLISHED_SCHEMA, publish_panel_csv
from rationlens.plans.scoring import final_results
from rationlens.plans.training import train
from rationlens.sources import files
from rationlens.sources.csv_tables import read_csv
from rationlens.sources.scratch import materialize, new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import table_path

logger = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """Raised when a required input path for a stage does not exist."""


@dataclass(frozen=True)
class Stage:
    name: str
    inputs: Sequence[str]
    run: Callable[[], None]


def run_end_to_end(
    spark: SparkSession, data_dir: str, *, root: str | None = None, rerun: bool = False
) -> DataFrame:
    """Publish the panel, train on that copy, score with the best models, and report per state, all under ``root``.

    A stage is marked complete only after all its output is written. Subsequent calls skip completed stages
    unless ``rerun`` is set.
    """
    root = root or new_scratch_path(spark, "end_to_end")
    csv_path = f"{root}/panel_csv"
    clustered_path = f"{root}/clustered"
    forecast_path = f"{root}/forecast"
    clusterer_path = f"{root}/models/clusterer"
    forecaster_path = f"{root}/models/forecaster"
    results_path = f"{root}/final_results"
    report_path = f"{root}/report"

    def run_publishing() -> None:
        publish_panel_csv(spark, data_dir, output=csv_path)

    def run_training() -> None:
        usable_df = materialize(
            get_usable_reports(read_csv(spark, csv_path, PUBLISHED_SCHEMA)),
            "usable_reports",
        )
        replace_table(
            train(usable_df, root, f"{root}/models", is_stored=True), f"{root}/metrics"
        )

    def run_scoring() -> None:
        models = load_served_models(spark, f"{root}/models")
        replace_table(
            final_results(
                spark.read.parquet(clustered_path), *models, THRESHOLD_RANK_ERROR
            ),
            results_path,
        )

    def run_report() -> None:
        input_dfs = [
            with_trimmed(spark.read.parquet(path), "state")
            for path in (results_path, forecast_path)
        ]
        replace_table(build_overview(*input_dfs), report_path)

    stages = [
        Stage("publish", [table_path(data_dir, "monthly_panel")], run_publishing),
        Stage("train", [csv_path], run_training),
        Stage("score", [clustered_path, clusterer_path, forecaster_path], run_scoring),
        Stage("report", [results_path, forecast_path], run_report),
    ]
    _run_pending_stages(spark, stages, f"{root}/progress", rerun)
    return spark.read.parquet(report_path)


def _run_pending_stages(
    spark: SparkSession, stages: Sequence[Stage], progress: str, rerun: bool
) -> None:
    """Run each stage, skipping those whose completion marker matches the upstream run ID unless ``rerun`` is set."""
    upstream_run_id = None
    for stage in stages:
        marker_path = f"{progress}/{stage.name}.json"
        marker = files.read_metadata(spark, marker_path)
        if marker and marker["upstream_run"] == upstream_run_id and not rerun:
            logger.info("Skipping the finished stage %s.", stage.name)
        else:
            missing = [
                input_path
                for input_path in stage.inputs
                if not files.exists(spark, input_path)
            ]
            if missing:
                raise MissingInputError(
                    f"The stage {stage.name} needs {', '.join(missing)}, which does not exist."
                )
            logger.info("Running the stage %s.", stage.name)
            files.write_note(spark, marker_path, {})
            stage.run()
            marker = {"run": uuid.uuid4().hex, "upstream_run": upstream_run_id}
            files.write_note(spark, marker_path, marker)
        upstream_run_id = marker["run"]
