"""A persisted table of sliding means that handles arbitrarily late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gaugeline.functions.clock import DAY, floor_to, utc_day
from gaugeline.operators.means import (
    TWO_MINUTE_WINDOW,
    WINDOW_KEY,
    SlidingWindow,
    merge_sums_aggregates,
    mean_and_count_columns,
    window_sums_schema,
    compute_window_sums,
)
from gaugeline.operators.readings import filter_labelled
from gaugeline.sizing import (
    repartition_for_tasks,
    scoped_parallelism,
    choose_task_count,
)
from gaugeline.sources.stored import MergeTable
from gaugeline.sources.tables import materialize


class MeanTable:
    """Stores partial sums per window and arrival day, so loads are idempotent and need no earlier readings.

    Each partition covers ``partition_seconds`` of windows. That value must not change for the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: SlidingWindow = TWO_MINUTE_WINDOW,
        partition_seconds: int = DAY,
    ):
        self._table = MergeTable(
            spark, path, f"{window_sums_schema()}, load_day bigint, load_no int"
        )
        self._window = window
        self._part_seconds = partition_seconds

    def load(self, readings: DataFrame) -> None:
        """Upsert partial sums by UTC arrival date, oldest first. Reloading a date replaces its sums for each window.

        A partial day can therefore be loaded early and reloaded with all its readings once it is complete.
        """
        dated_readings = filter_labelled(readings).withColumn(
            "load_day", utc_day("received_at")
        )
        with scoped_parallelism(readings):
            daily_sums = materialize(
                compute_window_sums(dated_readings, self._window, by=["load_day"]),
                "mean-loads",
                "load_day",
            )
        daily_sums = daily_sums.withColumn(
            "part", floor_to("window_end", self._part_seconds)
        )
        days = sorted(
            day for (day,) in daily_sums.select("load_day").distinct().collect()
        )
        for load_no, day in enumerate(days, max(self._table.batches(), default=0) + 1):
            partial_sums = daily_sums.filter(col("load_day") == day).withColumn(
                "load_no", lit(load_no)
            )
            self._table.merge(load_no, partial_sums, _filter_latest_load)

    def read(self) -> DataFrame:
        load_aggregates = count("*").cast("int").alias("load_count"), F.max(
            "load_day"
        ).alias("last_load_day")
        window_sums = (
            _repartition_by_window(self._table.read())
            .groupBy(*WINDOW_KEY)
            .agg(*merge_sums_aggregates(), *load_aggregates)
        )
        return window_sums.select(
            *WINDOW_KEY, *mean_and_count_columns(), "load_count", "last_load_day"
        )


def _repartition_by_window(shares: DataFrame) -> DataFrame:
    """Repartition by window key, sized from the partial sums because a few late readings can touch a large partition."""
    return repartition_for_tasks(shares, choose_task_count(shares), *WINDOW_KEY)


def _filter_latest_load(shares: DataFrame) -> DataFrame:
    latest_load_no = F.max("load_no").over(Window.partitionBy(*WINDOW_KEY, "load_day"))
    return (
        _repartition_by_window(shares)
        .withColumn("newest", latest_load_no)
        .filter(col("load_no") == col("newest"))
        .drop("newest")
    )
