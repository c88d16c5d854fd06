"""Jobs that import and export models in native MLlib format for use across Spark applications.

A *model set* is a directory of three saved models: a preprocessor, a clusterer and a forecaster.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rationlens.domain import CANDIDATE, CURRENT
from rationlens.models.exporting import export_model_set
from rationlens.models.forecasting import BOOSTED_TREES, GIVEN_TREES, RANDOM_FOREST
from rationlens.models.importing import import_model_set
from rationlens.models.store import ModelUnavailableError, save_model_by_role
from rationlens.operators.flagging import THRESHOLD_RANK_ERROR
from rationlens.plans.inputs import (
    rival_clusterers,
    rival_forecasters,
    load_served_models,
    load_usable_reports,
)
from rationlens.plans.scoring import final_results
from rationlens.session import run_concurrently
from rationlens.sources import files
from rationlens.sources.scratch import new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import collect_bounded, read_table

MAX_MODEL_FILES = 10_000

# The trees table does not record the training algorithm, so it is inferred from the model name by convention.
_MODEL_KINDS_BY_NAME = {CURRENT: BOOSTED_TREES, CANDIDATE: RANDOM_FOREST}


def import_mllib_models(
    spark: SparkSession,
    data_dir: str,
    *,
    model_set: str | None = None,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Import MLlib model sets of any supported model type, and write each set's final results.

    ``model_set`` is the directory of a single set; if omitted, all sets in the ``model_files`` table are imported. Each
    is saved to a subdirectory of ``models`` named after the set, where ``score_with_saved_models`` can load it.
    """
    models, usable_df = models or new_scratch_path(
        spark, "models"
    ), load_usable_reports(spark, data_dir)

    def import_and_score(path: str) -> DataFrame:
        name = path.rstrip("/").rpartition("/")[2]
        for model in import_model_set(spark, path):
            save_model_by_role(spark, model, f"{models}/{name}")
        results_df = final_results(
            usable_df,
            *load_served_models(spark, f"{models}/{name}"),
            THRESHOLD_RANK_ERROR,
        )
        return results_df.select(lit(name).alias("model_set"), "*")

    model_set_paths = [model_set] if model_set else _unpack_model_files(spark, data_dir)
    results_by_path = run_concurrently(
        spark, {path: partial(import_and_score, path) for path in model_set_paths}
    )
    return replace_table(
        _union_all(results_by_path.values()),
        output or new_scratch_path(spark, "final_results"),
    )


def export_native_models(
    spark: SparkSession,
    data_dir: str,
    *,
    destination: str | None = None,
    models: str | None = None,
    candidate: str | None = None,
) -> DataFrame:
    """Export the models as native MLlib model sets, then reload them and score every usable report.

    Writes ``current`` and ``candidate`` under ``destination``, overwriting any previous export. If ``models`` is
    given without ``candidate``, only ``current`` is written. Clusters are renumbered from 0, preserving their order.
    """
    destination, usable_df = destination or new_scratch_path(
        spark, "exported"
    ), load_usable_reports(spark, data_dir)
    if models and not candidate:
        model_sets = {CURRENT: load_served_models(spark, models)}
    else:
        loaded_models = [
            load(spark, data_dir, models, candidate)
            for load in (rival_clusterers, rival_forecasters)
        ]
        model_sets = {
            name: [models_by_name[name] for models_by_name in loaded_models]
            for name in (CURRENT, CANDIDATE)
        }

    def export_and_score(name: str) -> DataFrame:
        clusterer, forecaster = model_sets[name]
        if forecaster.kind == GIVEN_TREES:
            forecaster = replace(forecaster, kind=_MODEL_KINDS_BY_NAME[name])
        export_model_set(spark, clusterer, forecaster, f"{destination}/{name}")
        clusterer, forecaster = import_model_set(spark, f"{destination}/{name}")
        results_df = forecaster.predict(clusterer.score(usable_df))
        return results_df.select(
            lit(name).alias("model_name"),
            "record_id",
            "cluster",
            "anomaly_score",
            "prediction",
        )

    return _union_all(
        run_concurrently(
            spark, {name: partial(export_and_score, name) for name in model_sets}
        ).values()
    )


def _union_all(results: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, results)


def _unpack_model_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Extract the files in the ``model_files`` table to scratch space and return each model set's directory."""
    model_files = collect_bounded(
        read_table(spark, data_dir, "model_files"), MAX_MODEL_FILES, "model files"
    )
    if not model_files:
        raise ModelUnavailableError(f"The table of model files in {data_dir} is empty.")
    root = new_scratch_path(spark, "model_sets")
    for path, _, content in model_files:
        if ".." in path.split("/"):
            raise ModelUnavailableError(f"The model file {path} lies outside its set.")
        files.write_bytes(spark, f"{root}/{path}", content)
    return [
        f"{root}/{name}" for name in sorted({file.model_set for file in model_files})
    ]
