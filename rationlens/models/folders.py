"""Write model folders in MLlib's persistence format."""

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from rationlens.sources.tables import create_small_df


def build_model_metadata(
    spark: SparkSession, class_name: str, params: dict, **extra_metadata: object
) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.{class_name}",
        "timestamp": round(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"{class_name.rpartition('.')[2]}_{uuid.uuid4().hex[:12]}",
        "paramMap": params,
        "defaultParamMap": {},
    }
    return json.dumps(metadata | extra_metadata)


def write_model_folder(
    spark: SparkSession, path: str, metadata: str, **tables: DataFrame
) -> None:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")
    create_small_df(spark, [[metadata]], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/metadata")
