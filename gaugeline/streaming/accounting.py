"""Audit tables that track the outcome of consumed records, so that none are dropped silently.

Both tables are stored in the job's checkpoint folder. Each micro-batch is written once, even across restarts.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gaugeline.sources.stored import AppendTable
from gaugeline.sources.tables import create_local_dataframe
from gaugeline.streaming.runner import MicroBatch, Run

UNREADABLE = "unreadable"
FILTERED = "filtered"
LATE = "late"
PARTLY_LATE = "partly_late"
ACCEPTED = "accepted"

LATE_RECORD_SCHEMA = (
    "topic string, partition_no bigint, offset_no bigint, outcome string"
)
_RECORD_COUNTS_SCHEMA = "topic string, outcome string, record_count bigint"


class OutcomeStats(NamedTuple):
    """Record count and event-time range for one topic, outcome and quarantine status in a micro-batch."""

    topic: str
    sensor_type: str
    outcome: str
    quarantined: bool
    record_count: int
    first_ts: int | None
    last_ts: int | None


def record_counts_table(spark: SparkSession, run: Run) -> AppendTable:
    """Return the table of record counts per micro-batch, topic and outcome for a job that consumes topics."""
    return AppendTable(
        spark,
        f"{run.checkpoint}/record_counts",
        f"job_name string, batch_no bigint, {_RECORD_COUNTS_SCHEMA}",
    )


def late_rows_table(
    spark: SparkSession, run: Run, schema: str = LATE_RECORD_SCHEMA
) -> AppendTable:
    """Return the table of rows that arrived behind a job's watermark. ``schema`` may include any input column."""
    return AppendTable(
        spark,
        f"{run.checkpoint}/late_rows",
        f"job_name string, batch_no bigint, {schema}",
    )


def write_record_counts(batch: MicroBatch, records_df: DataFrame) -> list[OutcomeStats]:
    """Write record counts by ``topic`` and ``outcome``, and return the collected stats (a few rows per topic)."""
    grouped = records_df.groupBy("topic", "sensor_type", "outcome", "quarantined")
    outcome_stats = [
        OutcomeStats(*row)
        for row in grouped.agg(count("*"), F.min("ts"), F.max("ts")).collect()
    ]
    totals = Counter()
    for stats in outcome_stats:
        totals[stats.topic, stats.outcome] += stats.record_count
    counts_df = create_local_dataframe(
        records_df.sparkSession,
        [(*key, total) for key, total in totals.items()],
        _RECORD_COUNTS_SCHEMA,
    )
    record_counts_table(records_df.sparkSession, batch.run).append(
        batch.number, _with_batch_metadata(batch, counts_df).coalesce(1)
    )
    return outcome_stats


def filter_late_records(
    records_df: DataFrame, outcome_stats: list[OutcomeStats]
) -> DataFrame:
    """Return late and partly late records. ``outcome_stats`` bounds their ``ts``, so newer records can be skipped."""
    late_outcomes = LATE, PARTLY_LATE
    max_late_ts = max(
        (stats.last_ts for stats in outcome_stats if stats.outcome in late_outcomes),
        default=None,
    )
    if max_late_ts is None:
        return records_df.limit(0)
    return records_df.filter(
        (col("ts") <= max_late_ts) & col("outcome").isin(*late_outcomes)
    )


def write_late_rows(batch: MicroBatch, late_df: DataFrame) -> None:
    """Append to the late rows table. The first micro-batch is skipped: it has no watermark, so no late rows."""
    if batch.number > 0:
        late_rows_table(late_df.sparkSession, batch.run).append(
            batch.number, _with_batch_metadata(batch, late_df)
        )


def divert_late_rows(batch: MicroBatch, df: DataFrame, is_on_time: Column) -> DataFrame:
    """Write late rows to the late rows table and return the rows matching ``is_on_time``."""
    write_late_rows(batch, df.filter(~is_on_time))
    return df.filter(is_on_time)


def _with_batch_metadata(batch: MicroBatch, df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "job_name": lit(batch.run.job_name),
            "batch_no": lit(batch.number).cast("long"),
        }
    )
