"""Import models that were fitted and saved directly with MLlib. Each is loaded as the class named in its metadata."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import BisectingKMeansModel, KMeansModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from rationlens.domain import PREDICTOR_COLUMNS
from rationlens.models.clustering import Clusterer
from rationlens.models.forecasting import BOOSTED_TREES, RANDOM_FOREST, Forecaster
from rationlens.models.node_table import read_nodes
from rationlens.models.scaling import Scaling
from rationlens.models.store import ModelUnavailableError
from rationlens.models.vectors import VECTOR_COLUMN
from rationlens.session import run_concurrently
from rationlens.sources import files

# The three subfolders of a model set. The names are fixed regardless of the kinds of model they contain.
PREPROCESSING_FOLDER = "preprocessing_pipeline"
CLUSTERER_FOLDER = "kmeans_model"
FORECASTER_FOLDER = "gbt_model"

_FORECASTER_KINDS = {
    GBTRegressionModel: BOOSTED_TREES,
    RandomForestRegressionModel: RANDOM_FOREST,
}


def import_model_set(
    spark: SparkSession, input_dir: str
) -> tuple[Clusterer, Forecaster]:
    """Load a model set's clusterer and forecaster. The clusterer's scaling comes from the preprocessing pipeline."""

    def load_clusterer() -> Clusterer:
        scaling = import_scaling(spark, f"{input_dir}/{PREPROCESSING_FOLDER}")
        return import_clusterer(spark, f"{input_dir}/{CLUSTERER_FOLDER}", scaling)

    loaders = {
        "clusterer": load_clusterer,
        "forecaster": lambda: import_forecaster(
            spark, f"{input_dir}/{FORECASTER_FOLDER}"
        ),
    }
    return tuple(run_concurrently(spark, loaders).values())


def import_scaling(spark: SparkSession, path: str) -> Scaling:
    """Load the scaling from a saved pipeline of a ``VectorAssembler`` and a ``StandardScaler`` without centring."""
    match _load_mllib_model(spark, path, PipelineModel).stages:
        case [VectorAssembler() as assembler, StandardScalerModel() as scaler]:
            if scaler.getWithStd() and not scaler.getWithMean():
                return Scaling(
                    dict(
                        zip(
                            assembler.getInputCols(),
                            scaler.std.toArray().tolist(),
                            strict=True,
                        )
                    )
                )
    raise ModelUnavailableError(
        f"The pipeline at {path} does not just divide features by their standard deviations."
    )


def import_clusterer(spark: SparkSession, path: str, scaling: Scaling) -> Clusterer:
    """Load a k-means or bisecting k-means model that was fitted with the given scaling."""
    model = _load_mllib_model(spark, path, KMeansModel, BisectingKMeansModel)
    if model.getDistanceMeasure() != "euclidean" or len(
        model.clusterCenters()[0]
    ) != len(scaling.divisors):
        raise ModelUnavailableError(
            f"The model at {path} does not measure the scaled features by Euclidean distance."
        )
    return Clusterer.from_mllib(
        model.setFeaturesCol(VECTOR_COLUMN).setPredictionCol("cluster"), scaling
    )


def import_forecaster(spark: SparkSession, path: str) -> Forecaster:
    """Load a GBT or random forest model. Features must be month, households, price index and rainfall, in that order."""
    model = _load_mllib_model(spark, path, *_FORECASTER_KINDS)
    if model.numFeatures != len(PREDICTOR_COLUMNS):
        raise ModelUnavailableError(
            f"The model at {path} has {model.numFeatures} features instead of {PREDICTOR_COLUMNS}."
        )
    return Forecaster(
        _FORECASTER_KINDS[type(model)],
        read_nodes(spark, path, model, PREDICTOR_COLUMNS),
    )


def _load_mllib_model(spark: SparkSession, path: str, *expected_classes: type):
    if not files.exists(spark, f"{path}/metadata"):
        raise ModelUnavailableError(f"There is no MLlib model at {path}.")
    try:
        model = DefaultParamsReader.loadParamsInstance(path, spark)
    except (
        PySparkException,
        Py4JJavaError,
        ValueError,
        TypeError,
        AssertionError,
    ) as error:
        raise ModelUnavailableError(
            f"The MLlib model at {path} is unfinished or damaged."
        ) from error
    if not isinstance(model, expected_classes):
        expected_names = " or ".join(
            model_class.__name__ for model_class in expected_classes
        )
        raise ModelUnavailableError(
            f"The model at {path} is a {type(model).__name__}, not a {expected_names}."
        )
    return model
