"""Run a streaming job against stored tables in an isolated run folder."""

import time
from collections.abc import Callable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import date_to_epoch_seconds
from gaugeline.operators.messages import decode
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.registry import MessageFormat, SchemaRegistry, read_registry
from gaugeline.sources.replay import deliveries
from gaugeline.sources.tables import SCHEMAS, read_table, stream_files, table_path
from gaugeline.sources.topics import (
    RECORD_SCHEMA,
    FolderTopics,
    publishing_batch_number,
)
from gaugeline.streaming.runner import Run, run_concurrent_queries
from gaugeline.streaming.windows import start_quarantine
from gaugeline.streaming.wiring import JobIO

# Default cutoffs for splitting each table into two input batches.
READINGS_CUTOFF = date_to_epoch_seconds(2025, 10, 26)
RECORDS_CUTOFF = date_to_epoch_seconds(2025, 10, 29)
INSPECTIONS_CUTOFF = date_to_epoch_seconds(2025, 7, 15)

_ARRIVAL_COLUMNS = {
    "sensor_readings": "received_at",
    "topic_records": "broker_time",
    "inspections": "event_timestamp",
}


class StreamingJobHarness:
    """Manage the input, checkpoint and outputs for running one streaming job against a table.

    The table is streamed as a single backlog. If ``cutoff`` (epoch seconds) is set, it is split into two
    input batches instead: rows that arrived before the cutoff, and the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job_name: str,
        table: str,
        cutoff: int | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._table = table
        self._cutoff = cutoff
        self.folder = new_run_folder(spark, job_name)
        self.run = Run(f"{self.folder}/checkpoints/{job_name}")
        self.output = f"{self.folder}/output"
        self._input = (
            table_path(data_dir, table) if cutoff is None else f"{self.folder}/inbox"
        )

    @cached_property
    def registry(self) -> SchemaRegistry:
        return read_registry(self._spark, self._data_dir)

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self._input, SCHEMAS[self._table])

    def wiring(self, start_at_latest: bool = False) -> JobIO:
        source = FolderTopics(self._input, start_at_latest)
        return JobIO(
            source,
            FolderTopics(self.output),
            self.registry,
            f"{self.folder}/quarantine",
        )

    def deliveries(self) -> Iterator[int]:
        """Return an iterator that makes the next input batch available to the stream on each step."""
        if self._cutoff is None:
            return iter([1])
        df = read_table(self._spark, self._data_dir, self._table)
        return deliveries(
            df, _ARRIVAL_COLUMNS[self._table], [self._cutoff], self._input
        )

    def perform(
        self, *query_starters: Callable[[], StreamingQuery], downtime: float = 0
    ) -> None:
        """For each input batch, start the job's queries from their checkpoints and await termination.

        Wait at least ``downtime`` seconds between runs.
        """
        restart_at = time.monotonic()
        for _ in self.deliveries():
            time.sleep(max(0.0, restart_at - time.monotonic()))
            run_concurrent_queries(query_starters)
            restart_at = time.monotonic() + downtime

    def start_quarantine(self) -> StreamingQuery:
        """Start a query that quarantines readings that Spark's built-in windowing cannot process."""
        return start_quarantine(self.stream(), self.run, f"{self.folder}/quarantine")

    def appended(
        self, results: DataFrame, *extra_query_starters: Callable[[], StreamingQuery]
    ) -> DataFrame:
        """Append the streaming results to the output folder for each input batch, then read them back."""
        self.perform(
            lambda: self.run.to_folder(results, self.output), *extra_query_starters
        )
        return self._spark.read.schema(results.schema).parquet(self.output)

    def published(
        self, message_format: MessageFormat, schema: str = RECORD_SCHEMA
    ) -> DataFrame:
        """Decode the job's published records, adding ``out_topic`` and the ``run_no`` that wrote each one."""
        records = FolderTopics(self.output).read(self._spark, schema)
        return decode(records, self.registry.newest(), message_format).withColumns(
            {
                "out_topic": col("topic"),
                "record_key": col("record_key").cast("string"),
                "run_no": (publishing_batch_number() + 1).cast("int"),
            }
        )
