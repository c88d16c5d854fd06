"""Model persistence in a self-describing format, so that a model can be loaded from its path alone.

Each model's directory holds a manifest with its kind, ordered features and parameters, plus the MLlib model if one
is needed. The manifest is invalidated first and written last, so an interrupted save is never mistaken for a
complete model.

Jobs use a *models directory*, which holds the saved ``clusterer`` and ``forecaster``. If those are absent, externally
trained models are loaded from the parameter tables ``saved_scales``, ``saved_centers`` and ``saved_trees``.
"""

from typing import Any, TypeVar

from pyspark.ml.clustering import BisectingKMeansModel
from pyspark.ml.util import MLWritable
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from rationlens.domain import CURRENT, FEATURE_COLUMNS, PREDICTOR_COLUMNS
from rationlens.models.clustering import BISECTING_KMEANS, CLUSTERER_KINDS, Clusterer
from rationlens.models.forecasting import FORECASTER_KINDS, GIVEN_TREES, Forecaster
from rationlens.models.scaling import Scaling
from rationlens.models.trees import TreeNode
from rationlens.sources import files
from rationlens.sources.scratch import new_scratch_path
from rationlens.sources.tables import collect_bounded, read_table, table_path

Model = Scaling | Clusterer | Forecaster
Served = TypeVar("Served", Clusterer, Forecaster)

SCALING = "scaling"

# Maximum number of rows per model in a parameter table.
MAX_PARAMETER_ROWS = 100_000

_ROLES = {Scaling: "scaling", Clusterer: "clusterer", Forecaster: "forecaster"}


class ModelUnavailableError(LookupError):
    """Raised when a path holds no complete model of the requested type."""


def model_path(spark: SparkSession, models_dir: str | None, role: str) -> str:
    """Return the model path for a role under ``models_dir``, or a new scratch path if no directory is given."""
    return f"{models_dir}/{role}" if models_dir else new_scratch_path(spark, role)


def save_model_by_role(
    spark: SparkSession, model: Model, models_dir: str | None
) -> str:
    """Save a model to the ``model_path`` for its role and return that path."""
    path = model_path(spark, models_dir, _ROLES[type(model)])
    save_model(spark, model, path)
    return path


def load_clusterer(spark: SparkSession, models_dir: str) -> Clusterer:
    """Load the saved clusterer, falling back to the current one in the parameter tables."""
    if has_only_model_table(spark, models_dir, _ROLES[Clusterer], "saved_centers"):
        return load_clusterer_from_tables(spark, models_dir, CURRENT)
    return _load_model_by_role(spark, models_dir, Clusterer)


def load_forecaster(spark: SparkSession, models_dir: str) -> Forecaster:
    """Load the saved forecaster, falling back to the current one in the parameter tables."""
    if has_only_model_table(spark, models_dir, _ROLES[Forecaster], "saved_trees"):
        return load_forecaster_from_tables(spark, models_dir, CURRENT)
    return _load_model_by_role(spark, models_dir, Forecaster)


def load_clusterer_from_tables(
    spark: SparkSession, models_dir: str, model_name: str
) -> Clusterer:
    """Load the named clusterer from ``saved_centers``, with the scaling from ``saved_scales``."""
    divisors = dict(
        collect_bounded(
            read_table(spark, models_dir, "saved_scales"),
            MAX_PARAMETER_ROWS,
            "divisors",
        )
    )
    centers = {
        cluster: center
        for cluster, *center in sorted(
            _collect_parameter_rows(spark, models_dir, "saved_centers", model_name)
        )
    }
    return Clusterer(
        Scaling({feature: divisors[feature] for feature in FEATURE_COLUMNS}), centers
    )


def load_forecaster_from_tables(
    spark: SparkSession, models_dir: str, model_name: str
) -> Forecaster:
    """Load the named forecaster from ``saved_trees``."""
    return Forecaster(
        GIVEN_TREES,
        [
            TreeNode(*row)
            for row in _collect_parameter_rows(
                spark, models_dir, "saved_trees", model_name
            )
        ],
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to ``path``, overwriting any existing model regardless of its kind."""
    mllib_models = {}
    match model:
        case Scaling():
            manifest = {"kind": SCALING, **_serialize_scaling(model)}
        case Clusterer():
            manifest = {
                "kind": model.kind,
                **_serialize_scaling(model.scaling),
                "centers": dict(model.centers),
            }
            mllib_models = {} if model.splits is None else {"splits": model.splits}
        case Forecaster():
            manifest = {
                "kind": model.kind,
                "features": PREDICTOR_COLUMNS,
                "nodes": model.nodes,
            }
        case _:
            raise TypeError(f"Cannot save a {type(model).__name__}.")
    write_model_folder(spark, path, manifest, **mllib_models)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model according to the kind recorded in its manifest."""
    manifest = read_manifest(spark, path)
    kind = manifest["kind"]
    if kind in (*FORECASTER_KINDS, GIVEN_TREES):
        return Forecaster(kind, [TreeNode(*node) for node in manifest["nodes"]])
    if kind not in (SCALING, *CLUSTERER_KINDS):
        raise ModelUnavailableError(
            f"The model at {path} is of the kind {kind!r}, which has a loader of its own."
        )
    scaling = Scaling(
        dict(zip(manifest["features"], manifest["divisors"], strict=True))
    )
    if kind == SCALING:
        return scaling
    bisecting_model = (
        BisectingKMeansModel.load(f"{path}/splits")
        if kind == BISECTING_KMEANS
        else None
    )
    return Clusterer(
        scaling,
        {int(cluster): center for cluster, center in manifest["centers"].items()},
        bisecting_model,
    )


def write_model_folder(
    spark: SparkSession, path: str, manifest: dict[str, Any], **mllib_models: MLWritable
) -> None:
    """Overwrite the model at ``path`` with a manifest and one named subdirectory per MLlib model."""
    files.write_note(spark, f"{path}/manifest.json", {"kind": None})
    for name, model in mllib_models.items():
        model.write().overwrite().save(f"{path}/{name}")
    files.write_note(spark, f"{path}/manifest.json", manifest)


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the manifest at ``path``, raising if the model is missing or incomplete."""
    manifest = files.read_metadata(spark, f"{path}/manifest.json")
    if manifest and manifest["kind"]:
        return manifest
    if files.exists(spark, f"{path}/manifest.json"):
        raise ModelUnavailableError(f"The model at {path} was not saved completely.")
    raise ModelUnavailableError(f"There is no model at {path}.")


def has_only_model_table(
    spark: SparkSession, models_dir: str, role: str, table: str
) -> bool:
    """Return whether ``models_dir`` contains the parameter table but no saved model for the role."""
    return files.exists(spark, table_path(models_dir, table)) and not files.exists(
        spark, f"{models_dir}/{role}"
    )


def _load_model_by_role(
    spark: SparkSession, models_dir: str, model_class: type[Served]
) -> Served:
    path = f"{models_dir}/{_ROLES[model_class]}"
    model = load_model(spark, path)
    if not isinstance(model, model_class):
        raise ModelUnavailableError(f"The model at {path} is no {_ROLES[model_class]}.")
    return model


def _collect_parameter_rows(
    spark: SparkSession, models_dir: str, table: str, model_name: str
) -> list[Row]:
    parameters_df = (
        read_table(spark, models_dir, table)
        .where(col("model_name") == model_name)
        .drop("model_name")
    )
    rows = collect_bounded(
        parameters_df, MAX_PARAMETER_ROWS, f"rows of one model in {table}"
    )
    if not rows:
        raise ModelUnavailableError(
            f"There is no model {model_name!r} in {table_path(models_dir, table)}."
        )
    return rows


def _serialize_scaling(scaling: Scaling) -> dict[str, list]:
    return {
        "features": list(scaling.divisors),
        "divisors": list(scaling.divisors.values()),
    }
