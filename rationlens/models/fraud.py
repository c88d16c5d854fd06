"""Classifiers for fraud and fraud type, trained on audited reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    nullif,
    when,
)

from rationlens.domain import FEATURE_COLUMNS, FRAUD_TYPES, SEED
from rationlens.models.store import (
    MAX_PARAMETER_ROWS,
    ModelUnavailableError,
    has_only_model_table,
    read_manifest,
    write_model_folder,
)
from rationlens.models.trees import TreeNode, group_nodes_by_tree, with_leaf_sums
from rationlens.models.vectors import VECTOR_COLUMN, training_vectors, with_vector
from rationlens.session import run_concurrently
from rationlens.sources.tables import collect_bounded, read_table

# The model kind in the manifest, also used as the subfolder name in a models folder.
KIND = "fraud_classifier"

# Fraud is concentrated in the tails of the ratio features, so the forests need far finer bins than MLlib's default.
FOREST_SETTINGS = {"numTrees": 20, "maxDepth": 6, "maxBins": 256}

# Disable unused output columns so that each forest computes only the one that is needed.
_OUTPUT_COLUMN_PARAMS = {
    "whether": {
        "probabilityCol": "whether",
        "predictionCol": "",
        "rawPredictionCol": "",
    },
    "which": {"probabilityCol": "", "predictionCol": "which", "rawPredictionCol": ""},
}


@dataclass(frozen=True)
class FraudClassifier:
    """Two random forests over the anomaly features: ``whether`` detects fraud and ``which`` predicts its type."""

    whether: RandomForestClassificationModel
    which: RandomForestClassificationModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and ``likely_type``, the most likely type given that the report is fraudulent."""
        predictions_df = self.which.transform(
            self.whether.transform(with_vector(rows, FEATURE_COLUMNS))
        )
        return predictions_df.select(
            *rows.columns,
            vector_to_array(col("whether"))[1].alias("fraud_probability"),
            lit(list(FRAUD_TYPES))[col("which").cast("int")].alias("likely_type"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        manifest = {
            "kind": KIND,
            "features": FEATURE_COLUMNS,
            "fraud_types": FRAUD_TYPES,
        }
        write_model_folder(
            spark, path, manifest, whether=self.whether, which=self.which
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudClassifier":
        if read_manifest(spark, path)["kind"] != KIND:
            raise ModelUnavailableError(f"There is no fraud classifier at {path}.")
        return cls(
            *[
                RandomForestClassificationModel.load(f"{path}/{name}")
                for name in ("whether", "which")
            ]
        )


@dataclass(frozen=True)
class ExternalFraudForest:
    """An externally trained forest.

    ``shares`` maps each node to its fraud probability, followed by the probability of each type given fraud.
    """

    shares: Mapping[TreeNode, Sequence[float]]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the mean ``fraud_probability`` and the top ``likely_type`` by summed probability. Ties go to the first."""
        fraud_col, *type_cols = sum_cols = [
            f"_{outcome}" for outcome in ("fraud", *FRAUD_TYPES)
        ]
        top_type_exprs = [
            when(col(type_col) == greatest(*type_cols), fraud_type)
            for type_col, fraud_type in zip(type_cols, FRAUD_TYPES)
        ]
        return with_leaf_sums(
            rows, list(self.shares), sum_cols, self.shares.get
        ).select(
            *rows.columns,
            (col(fraud_col) / len(group_nodes_by_tree(self.shares))).alias(
                "fraud_probability"
            ),
            coalesce(*top_type_exprs).alias("likely_type"),
        )


def load_classifier(
    spark: SparkSession, models_dir: str
) -> FraudClassifier | ExternalFraudForest:
    """Load the saved fraud classifier from ``models_dir``, falling back to its ``saved_fraud_trees`` table."""
    if not has_only_model_table(spark, models_dir, KIND, "saved_fraud_trees"):
        return FraudClassifier.load(spark, f"{models_dir}/{KIND}")
    rows = collect_bounded(
        read_table(spark, models_dir, "saved_fraud_trees"),
        MAX_PARAMETER_ROWS,
        "fraud tree nodes",
    )
    if not rows:
        raise ModelUnavailableError(
            f"The table of fraud trees in {models_dir} is empty."
        )
    return ExternalFraudForest(
        {TreeNode(*row[:5], weight=1.0): row[4:] for row in rows}
    )


def fit_classifier(rows: DataFrame, seed: int = SEED) -> FraudClassifier | None:
    """Fit on the valid rows that are labelled. Return None unless both classes and all fraud types are present."""
    labels = {
        "whether": when(col("is_fraud").isin(0, 1), col("is_fraud")),
        "which": nullif(
            array_position(lit(list(FRAUD_TYPES)), col("fraud_type")), lit(0)
        )
        - 1,
    }
    num_classes = {"whether": 2, "which": len(FRAUD_TYPES)}
    counts = rows.agg(
        *[
            array(
                *[count_if(label == value) for value in range(num_classes[name])]
            ).alias(name)
            for name, label in labels.items()
        ]
    ).first()
    if not all(count for class_counts in counts for count in class_counts):
        return None
    fit_tasks = {
        name: partial(_fit_forest, rows, name, label, sum(counts[name]), seed)
        for name, label in labels.items()
    }
    return FraudClassifier(**run_concurrently(rows.sparkSession, fit_tasks))


def _fit_forest(
    rows: DataFrame, name: str, label: Column, records: int, seed: int
) -> RandomForestClassificationModel:
    labelled_df = rows.withColumn("label", label.cast("double")).where(
        "label IS NOT NULL"
    )
    estimator = RandomForestClassifier(
        featuresCol=VECTOR_COLUMN,
        seed=seed,
        **_OUTPUT_COLUMN_PARAMS[name],
        **FOREST_SETTINGS,
    )
    with training_vectors(labelled_df, records, FEATURE_COLUMNS, ["label"]) as vectors:
        return estimator.fit(vectors)
