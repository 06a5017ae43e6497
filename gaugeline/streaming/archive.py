"""Jobs that ingest all sensor topics into a deduplicated archive of readings or a ledger of consumed offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import DAY, floor_to
from gaugeline.functions.values import utf8_text
from gaugeline.operators.quality import READING_DEDUP_KEY
from gaugeline.operators.topic_audit import TOPIC_PARTITION_KEY
from gaugeline.sources.stored import MergeTable, SnapshotTable
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.wiring import JobIO


def archive_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the archive table: one row per distinct reading, with its first arrival time and delivery count."""
    schema = (
        "sensor_type string, record_key string, label string, ts bigint, val double, first_received_ms bigint, "
        "copies bigint"
    )
    return MergeTable(spark, path, schema)


def start_archiver(
    spark: SparkSession,
    wiring: JobIO,
    run: Run,
    archive: MergeTable,
    topics: Sequence[str] | None = None,
    part_seconds: int = DAY,
) -> StreamingQuery:
    """Upsert readings into an :func:`archive_table`, deduplicating them no matter how late they arrive.

    The archive is partitioned by event time in intervals of ``part_seconds``. A duplicate lands in the same
    partition as its original, so the job needs no streaming state. Partitions without new rows are not rewritten.
    """

    def process_batch(batch: MicroBatch) -> None:
        updates_df = wiring.accept(
            batch, *READING_DEDUP_KEY, "broker_time"
        ).rows.withColumns(
            {
                "record_key": utf8_text("record_key"),
                "first_received_ms": unix_millis("broker_time"),
                "copies": lit(1).cast("long"),
                "part": floor_to("ts", part_seconds),
            }
        )
        archive.merge(batch.number, updates_df.drop("broker_time"), _merge_duplicates)

    return run.each_batch(wiring.decoded(spark, topics, run.checkpoint), process_batch)


def ledger_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the ledger table: one row per topic partition with at least one consumed record."""
    schema = (
        "topic string, partition_no bigint, first_offset bigint, last_offset bigint, record_count bigint, "
        "readable_count bigint, newest_ts bigint"
    )
    return SnapshotTable(spark, path, schema)


def start_ledger(
    spark: SparkSession, wiring: JobIO, run: Run, ledger: SnapshotTable
) -> StreamingQuery:
    """Track this subscription's consumed offsets and record counts per topic partition in a :func:`ledger_table`."""
    metrics = {
        "first_offset": (F.min, col("offset_no")),
        "last_offset": (F.max, col("offset_no")),
        "record_count": (F.sum, lit(1)),
        "readable_count": (F.sum, col("reason").isNull().cast("int")),
        "newest_ts": (F.max, col("ts")),
    }

    def process_batch(batch: MicroBatch) -> None:
        by_partition = batch.rows.unionByName(ledger.read(before=batch.number)).groupBy(
            *TOPIC_PARTITION_KEY
        )
        ledger.replace(
            batch.number,
            by_partition.agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in metrics.items())
            ),
        )

    decoded_df = wiring.decoded(spark, None, run.checkpoint, allow_loss=True)
    return run.each_batch(
        decoded_df.select(
            *TOPIC_PARTITION_KEY,
            *(expr.alias(name) for name, (_, expr) in metrics.items())
        ),
        process_batch,
    )


def _merge_duplicates(readings: DataFrame) -> DataFrame:
    return readings.groupBy("part", *READING_DEDUP_KEY).agg(
        F.min("first_received_ms").alias("first_received_ms"),
        F.sum("copies").alias("copies"),
    )
