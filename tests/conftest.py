import os

import pytest
from pyspark.sql import SparkSession

from gaugeline.operators.skew import ROWS_PER_TASK_SETTING
from gaugeline.operators.slices import SLICE_SETTING
from gaugeline.plans.saved_model import train_and_save_model
from gaugeline.sizing import ROWS_PER_PARTITION_SETTING
from tests.odd_plant import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone where DST ends during the sample data, to expose any use of local time.

    Failed tasks are retried, as on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.driver.memory", "6g")
        # Small queries finish too quickly to benefit from the JVM's optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Create a session with short time slices and small tasks so a few rows exercise every skew-handling path."""
    session = spark.newSession()
    session.conf.set(SLICE_SETTING, "45")
    session.conf.set(ROWS_PER_TASK_SETTING, "4")
    return session


@pytest.fixture(scope="session")
def outgrown_spark(spark):
    """Create a session that is underpartitioned for a few thousand rows: two shuffle partitions, 500-row target."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_PARTITION_SETTING, "500")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-plant"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def model_path(spark, sample_dir):
    return train_and_save_model(spark, sample_dir)
