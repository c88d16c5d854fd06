"""A persisted anomaly threshold, computed once so that later reports are flagged consistently."""

from pyspark.sql import DataFrame

from rationlens.models.clustering import Clusterer
from rationlens.models.store import save_model_by_role, load_clusterer
from rationlens.operators.flagging import compute_score_threshold
from rationlens.sources import files


def get_or_create_detector(
    history_df: DataFrame, models_dir: str, detector_dir: str
) -> tuple[Clusterer, float | None]:
    """Return the clusterer and threshold stored in ``detector_dir``, creating them if needed.

    The first call loads the clusterer from ``models_dir`` and computes the threshold by scoring the usable reports
    in ``history_df``. They are stored together because a threshold is only valid for the model that produced it.
    """
    spark = history_df.sparkSession
    path = f"{detector_dir}/threshold.json"
    if metadata := files.read_metadata(spark, path):
        return load_clusterer(spark, detector_dir), metadata["threshold"]
    clusterer = load_clusterer(spark, models_dir)
    threshold = compute_score_threshold(clusterer.score(history_df))
    save_model_by_role(spark, clusterer, detector_dir)
    files.write_note(spark, path, {"threshold": threshold})
    return clusterer, threshold
