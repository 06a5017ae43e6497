"""Spark session setup for the jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Recording the Python call site of every column expression slows down the planning of each micro-batch.
_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

# Local runs do not need the Spark UI or the console progress bar.
_LOCAL_SETTINGS = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one from the ``spark-submit`` config, falling back to local mode.

    Results do not depend on session settings, so the jobs also work with any other session.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("gaugeline").config(map=_SETTINGS)
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if local_cores or not is_spark_submit:
        cores = local_cores or os.cpu_count()
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
        builder = builder.config(map=_LOCAL_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
