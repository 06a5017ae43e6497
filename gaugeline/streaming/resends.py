"""Streaming means over deduplicated readings.

Streaming ``dropDuplicates`` shuffles every duplicate of a reading to one task and stores every reading
of a backlog in state. Calling ``distinct`` per micro-batch deduplicates before the shuffle, and only
readings in open windows need to be retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import MINUTE
from gaugeline.operators.means import (
    TWO_MINUTE_WINDOW,
    SlidingWindow,
    compute_sliding_means,
)
from gaugeline.operators.quality import READING_DEDUP_KEY
from gaugeline.operators.readings import filter_labelled
from gaugeline.sources.stored import AppendTable
from gaugeline.streaming.accounting import write_late_rows
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.watermarks import is_after_watermark, compute_watermark


def mean_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the mean log table: one row per series and closed window."""
    schema = "sensor_type string, label string, window_end bigint, mean float, reading_count int"
    return AppendTable(spark, path, schema)


def start_means_without_resends(
    readings: DataFrame,
    run: Run,
    log: AppendTable,
    window: SlidingWindow = TWO_MINUTE_WINDOW,
    lateness: int = MINUTE,
) -> StreamingQuery:
    """Append each window to a :func:`mean_log` once the latest reading of any series is ``lateness`` past its end."""
    schema = (
        "sensor_type string, record_key string, label string, ts bigint, val double"
    )
    reading_state = run.carried(readings.sparkSession, "recent_readings", schema)

    def process_batch(batch: MicroBatch) -> None:
        buffered = reading_state.read(before=batch.number)
        new_readings = batch.cached(batch.rows)
        combined = new_readings.unionByName(buffered)
        previous_watermark = compute_watermark(buffered, lateness)
        watermark = compute_watermark(combined, lateness)
        first_windows = new_readings.withColumn("window_end", window.end_range()[0])
        write_late_rows(
            batch,
            first_windows.filter(
                ~is_after_watermark(previous_watermark, time="window_end")
            ),
        )
        is_newly_closed = is_after_watermark(
            previous_watermark, time="window_end"
        ) & ~is_after_watermark(watermark, time="window_end")
        log.append(
            batch.number,
            compute_sliding_means(combined.distinct(), window).filter(is_newly_closed),
        )
        reading_state.replace(
            batch.number,
            combined.filter(
                is_after_watermark(watermark, reach=window.length)
            ).distinct(),
        )

    return run.each_batch(
        filter_labelled(readings).select(*READING_DEDUP_KEY), process_batch
    )
