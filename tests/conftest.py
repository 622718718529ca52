import os
import tempfile

import pytest
from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from ratepanel.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("ratepanel-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "8")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    # Many small jobs: quick compilation pays more than fast code.
    SparkContext._ensure_initialized(conf=SparkConf(loadDefaults=False).set(
        "spark.driver.extraJavaOptions", "-XX:TieredStopAtLevel=1"))
    if not SparkConf().contains("spark.checkpoint.dir"):
        # Tests only: a private scratch folder when the environment names none.
        builder = builder.config("spark.checkpoint.dir",
                                 tempfile.mkdtemp(prefix="ratepanel-tests-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
