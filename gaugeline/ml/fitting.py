"""Shared utilities for model fitting."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SEED = 7
CONCURRENT_FITS = 6


def fit_concurrently[Item, Result](
    spark: SparkSession, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run fits concurrently, since a single fit is a chain of short Spark jobs that leaves executors idle."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), item)
            for item in items
        ]
        return [future.result() for future in futures]
