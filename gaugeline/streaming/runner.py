"""Start, checkpoint and supervise streaming queries."""

import threading
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.sources.stored import SnapshotTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Applied only to options that the session has not set.
STREAM_DEFAULTS = {
    # Merge session windows before the shuffle so that a hot key's readings do not all land in one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Allow a small micro-batch to be coalesced into a few partitions when it is cached and written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Applied in the same way, unless the session configures its own state store provider.
STATE_DEFAULTS = {
    # RocksDB lets state exceed the heap, and changelog checkpointing uploads only the changes.
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs a read per write. Query progress still reports updates, removals and bytes.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, it is retried with the same rows, ``number`` and ``producer``."""

    rows: DataFrame
    number: int
    producer: str
    run: "Run"
    _cleanup: ExitStack

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until this micro-batch finishes."""
        self._cleanup.callback(df.unpersist)
        return df.persist()


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a streaming job.

    Without ``interval_seconds``, the job processes all available input and stops. In either mode,
    restarting with the same ``checkpoint`` resumes where the job left off.
    """

    checkpoint: str
    interval_seconds: float | None = None

    @property
    def job_name(self) -> str:
        """The last component of the checkpoint path."""
        return self.checkpoint.rstrip("/").rpartition("/")[2]

    def to_folder(self, results: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet folder with exactly-once semantics."""
        return self._start(
            results.sparkSession,
            results.writeStream.format("parquet").option("path", path),
        )

    def each_batch(
        self, stream: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. Its writes must be safe to retry."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with ExitStack() as cleanup:
                process_batch(MicroBatch(batch_df, batch_id, query_id, self, cleanup))

        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(run_batch)
        )

    def carried(self, spark: SparkSession, name: str, schema: str) -> SnapshotTable:
        """Return a state table in the checkpoint directory that persists between micro-batches.

        Spark's keyed state sends all rows for a key to one task and supports only one watermark per query.
        Jobs that must split a hot series, or need per-series watermarks, store their state in a table
        instead and run the batch operators on it together with the new rows.
        """
        return SnapshotTable(spark, f"{self.checkpoint}/carried/{name}", schema)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(1000 * self.interval_seconds)} milliseconds"
            )
        query_name = f"{self.job_name}-{zlib.crc32(self.checkpoint.encode()):08x}"
        with _QUERY_START_LOCK, _apply_session_defaults(spark):
            return (
                writer.queryName(query_name)
                .option("checkpointLocation", f"{self.checkpoint}/stream")
                .start()
            )


def run_concurrent_queries(
    query_factories: Iterable[Callable[[], StreamingQuery]], poll_seconds: float = 0.1
) -> None:
    """Start queries and wait for all to terminate. If one fails, stop the others and raise its error."""
    with ExitStack() as cleanup:
        active_queries = []
        for start_query in query_factories:
            active_queries.append(start_query())
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(poll_seconds)
            ]


@contextmanager
def _apply_session_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset options. A query keeps them because it copies the config at startup."""
    defaults = (
        STREAM_DEFAULTS
        if spark.conf.get(_STATE_STORE, None)
        else STREAM_DEFAULTS | STATE_DEFAULTS
    )
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, so Spark's default of 200 only adds overhead in local mode.
        defaults = defaults | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
