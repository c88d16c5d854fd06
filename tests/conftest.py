import os
from pathlib import Path

import pytest
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.regression import RandomForestRegressor

from rationlens.models import vectors
from rationlens.session import get_session
from tests.building import write_data_dir
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "rationlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Return a data directory in which all tables except the pretrained models are empty."""
    return write_data_dir(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs exercise the same code paths as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table training path, and fail on any MLlib fit that would cache the reports as objects."""

    def fail_on_fit(estimator, *args):
        raise AssertionError(f"{type(estimator).__name__} would cache every report.")

    monkeypatch.setattr(vectors, "MOST_VECTORS", 0)
    for estimator in (KMeans, BisectingKMeans, RandomForestRegressor):
        monkeypatch.setattr(estimator, "fit", fail_on_fit)
