import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_dir(scale: str = "sf0.01") -> str:
    """A folder of raw feeds; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Scratch tables go under spark.checkpoint.dir; without one the library makes a local folder itself.
    yield session


@pytest.fixture(scope="session")
def feeds():
    return data_dir("sf0.01")


@pytest.fixture()
def scratch(spark):
    from starhouse.sources.snapshots import new_folder

    return new_folder(spark, "test")
