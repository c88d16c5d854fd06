"""Export models in MLlib's native format, so that any Spark application can load them without this library.

MLlib cannot build a model from fitted parameters, so its folders are written directly: tables first, metadata last.
"""

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from rationlens.domain import PREDICTOR_COLUMNS
from rationlens.models.clustering import Clusterer
from rationlens.models.folders import build_model_metadata, write_model_folder
from rationlens.models.forecasting import RANDOM_FOREST, Forecaster
from rationlens.models.importing import (
    CLUSTERER_FOLDER,
    FORECASTER_FOLDER,
    PREPROCESSING_FOLDER,
)
from rationlens.models.node_table import NODE_TABLE_SCHEMA, build_node_data
from rationlens.models.scaling import Scaling
from rationlens.models.trees import group_nodes_by_tree
from rationlens.models.vectors import VECTOR_COLUMN
from rationlens.session import run_concurrently
from rationlens.sources.tables import create_small_df

# Input vector columns of the exported models. Users must assemble the predictors into PREDICTOR_VECTOR themselves.
RAW_VECTOR = "raw_features"
PREDICTOR_VECTOR = "forecast_features"


def export_model_set(
    spark: SparkSession, clusterer: Clusterer, forecaster: Forecaster, output_dir: str
) -> None:
    """Write the preprocessing pipeline, clusterer and forecaster to ``output_dir``, overwriting models of any kind."""
    writers = {
        PREPROCESSING_FOLDER: partial(_write_preprocessing, spark, clusterer.scaling),
        CLUSTERER_FOLDER: partial(_write_clusterer, spark, clusterer),
        FORECASTER_FOLDER: partial(_write_forecaster, spark, forecaster),
    }
    run_concurrently(
        spark,
        {
            name: partial(writer, f"{output_dir}/{name}")
            for name, writer in writers.items()
        },
    )


def _write_preprocessing(spark: SparkSession, scaling: Scaling, path: str) -> None:
    # Stage folders are named by UID, so fixed UIDs let each export overwrite the previous export's stages.
    assembler_uid = "VectorAssembler_features"
    scaler_uid = "StandardScaler_features"
    assembler_params = {"inputCols": list(scaling.divisors), "outputCol": RAW_VECTOR}
    metadata = build_model_metadata(
        spark, "feature.VectorAssembler", assembler_params, uid=assembler_uid
    )
    write_model_folder(spark, f"{path}/stages/0_{assembler_uid}", metadata)

    divisors = list(scaling.divisors.values())
    stats_df = create_small_df(
        spark,
        [(divisors, [0.0] * len(divisors))],
        "std array<double>, mean array<double>",
    )
    scaler_params = {
        "inputCol": RAW_VECTOR,
        "outputCol": VECTOR_COLUMN,
        "withMean": False,
        "withStd": True,
    }
    write_model_folder(
        spark,
        f"{path}/stages/1_{scaler_uid}",
        build_model_metadata(
            spark, "feature.StandardScalerModel", scaler_params, uid=scaler_uid
        ),
        data=stats_df.withColumns(
            {name: array_to_vector(name) for name in stats_df.columns}
        ),
    )
    write_model_folder(
        spark,
        path,
        build_model_metadata(
            spark, "PipelineModel", {"stageUids": [assembler_uid, scaler_uid]}
        ),
    )


def _write_clusterer(spark: SparkSession, clusterer: Clusterer, path: str) -> None:
    if clusterer.splits is not None:
        clusterer.splits.copy().setPredictionCol("prediction").write().overwrite().save(
            path
        )
        return
    centers = [list(center) for _, center in sorted(clusterer.centers.items())]
    centers_df = create_small_df(
        spark, enumerate(centers), "clusterIdx int, clusterCenter array<double>"
    )
    metadata = build_model_metadata(
        spark,
        "clustering.KMeansModel",
        {"k": max(2, len(centers)), "featuresCol": VECTOR_COLUMN},
    )
    write_model_folder(
        spark,
        path,
        metadata,
        data=centers_df.withColumn("clusterCenter", array_to_vector("clusterCenter")),
    )


def _write_forecaster(spark: SparkSession, forecaster: Forecaster, path: str) -> None:
    trees = list(group_nodes_by_tree(forecaster.nodes).values())
    is_forest = forecaster.kind == RANDOM_FOREST
    params = {
        "featuresCol": PREDICTOR_VECTOR,
        "labelCol": "offtake",
        "impurity": "variance",
    }
    nodes, tree_metadata = [], []
    for tree_id, tree in enumerate(trees):
        # MLlib's random forest uses an unweighted mean of its trees, so scale the node values by the weights instead.
        weight, scale_factor = (
            (1.0, tree[1].weight * len(trees)) if is_forest else (tree[1].weight, 1.0)
        )
        nodes += [
            (tree_id, node)
            for node in build_node_data(tree, PREDICTOR_COLUMNS, scale_factor)
        ]
        tree_metadata.append(
            (
                tree_id,
                build_model_metadata(
                    spark, "regression.DecisionTreeRegressionModel", params
                ),
                weight,
            )
        )
    class_name, tree_count_param = (
        ("RandomForestRegressionModel", "numTrees")
        if is_forest
        else ("GBTRegressionModel", "maxIter")
    )
    extra_metadata = {"numFeatures": len(PREDICTOR_COLUMNS), "numTrees": len(trees)}
    write_model_folder(
        spark,
        path,
        build_model_metadata(
            spark,
            f"regression.{class_name}",
            {**params, tree_count_param: len(trees)},
            **extra_metadata,
        ),
        data=create_small_df(spark, nodes, NODE_TABLE_SCHEMA),
        treesMetadata=create_small_df(
            spark, tree_metadata, "_1 int, _2 string, _3 double"
        ),
    )
