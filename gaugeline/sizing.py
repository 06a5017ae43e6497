"""Scale the task count with table size to limit how much data each task sorts or aggregates.

A session has a fixed number of shuffle partitions, and Spark coalesces them by compressed size. A reading
compresses to about a dozen bytes but takes hundreds in chained window operations, so tasks are sized by row count.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PARTITION_SETTING = "spark.gaugeline.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 400_000

_BYTES_PER_ROW = 16


def estimate_row_count(df: DataFrame) -> float:
    """Estimate the row count from the optimized plan's size statistics, without triggering a Spark job."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        / _BYTES_PER_ROW
    )


def tasks_needed(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum task count for ``n_rows`` at the configured rows per partition."""
    return math.ceil(n_rows / _rows_per_partition(spark))


def choose_task_count(df: DataFrame, n_rows: int | None = None) -> int | None:
    """Return the task count for ``df``, or None if Spark's default is sufficient.

    Triggers a count unless the estimated size fits in one partition or ``n_rows`` is provided.
    """
    spark = df.sparkSession
    if estimate_row_count(df) <= _rows_per_partition(spark):
        return None
    min_tasks = tasks_needed(spark, df.count() if n_rows is None else n_rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(min_tasks, shuffle_partitions)
        if min_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_for_tasks(df: DataFrame, n_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``n_tasks`` is set (see :func:`choose_task_count`).

    Windows and aggregations whose keys include ``keys`` reuse this partitioning without another shuffle.
    """
    return df.repartition(n_tasks, *keys) if n_tasks else df


def scoped_parallelism(
    df: DataFrame, n_rows: int | None = None
) -> AbstractContextManager:
    """Return a context manager that sets scan and shuffle parallelism for ``df`` using :func:`choose_task_count`.

    Unlike :func:`repartition_for_tasks`, this preserves partial aggregation before the shuffle, limiting hot-key skew.
    """
    if not (n_tasks := choose_task_count(df, n_rows)):
        return nullcontext()
    settings = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(df.sparkSession, settings)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _rows_per_partition(spark: SparkSession) -> int:
    return int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )
