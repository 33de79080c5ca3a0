import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lending_rates import prepare_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    prepare_session(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = tempfile.mkdtemp(prefix="lending-tests-")
        session.sparkContext.setCheckpointDir(ckpt)
        session.conf.set("spark.checkpoint.dir", ckpt)
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def folder(spark):
    """A fresh folder below the checkpoint root for tables a test writes."""
    from lending_rates.session import run_folder
    return run_folder(spark, "test")
