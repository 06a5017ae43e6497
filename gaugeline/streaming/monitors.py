"""Streaming monitors for latest values, severity level changes, and gaps in sensor data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import DAY, MINUTE, seconds_between, floor_to
from gaugeline.functions.levels import NORMAL, severity
from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators.events import is_monitored, level_of
from gaugeline.operators.readings import filter_finite
from gaugeline.operators.runs import find_gaps, find_runs
from gaugeline.sources.settings import EventSetting
from gaugeline.sources.stored import AppendTable, SnapshotTable
from gaugeline.streaming.accounting import divert_late_rows
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.watermarks import is_after_watermark, compute_watermark
from gaugeline.streaming.windows import windowed_means

_SERIES_SCHEMA = "sensor_type string, label string"


def latest_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table that holds the latest reading for each series."""
    return SnapshotTable(
        spark,
        path,
        f"{_SERIES_SCHEMA}, reading_id bigint, ts bigint, val double, severity string",
    )


def start_latest_readings(
    readings: DataFrame,
    run: Run,
    table: SnapshotTable,
    settings: Sequence[EventSetting],
) -> StreamingQuery:
    """Maintain the latest finite reading and its severity for each series in a :func:`latest_table`."""
    reading_columns = ("ts", "reading_id", "val")

    def process_batch(batch: MicroBatch) -> None:
        latest_readings = (
            batch.rows.unionByName(table.read(before=batch.number).drop("severity"))
            .groupBy(*SERIES_KEY_COLUMNS)
            .agg(F.max(struct(*reading_columns)).alias("newest"))
            .select(*SERIES_KEY_COLUMNS, "newest.*")
        )
        level = when(is_monitored(settings), level_of("val", settings))
        table.replace(
            batch.number, latest_readings.withColumn("severity", severity(level))
        )

    return run.each_batch(
        filter_finite(readings).select(*SERIES_KEY_COLUMNS, *reading_columns),
        process_batch,
    )


def level_change_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the level change table: one row per window whose severity differs from the previous window's."""
    schema = f"{_SERIES_SCHEMA}, window_end bigint, mean float, previous_severity string, severity string"
    return AppendTable(spark, path, schema)


def start_mean_alarms(
    readings: DataFrame, run: Run, log: AppendTable, settings: Sequence[EventSetting]
) -> StreamingQuery:
    """Classify sliding means as their windows close, and append level changes to a :func:`level_change_log`.

    Averaging smooths out isolated spikes. State is stored only for series that are not at the normal level.
    """
    alarm_state = run.carried(
        readings.sparkSession, "in_alarm", f"{_SERIES_SCHEMA}, ts bigint, level int"
    )

    def process_batch(batch: MicroBatch) -> None:
        closed_windows = batch.cached(batch.rows)
        if not closed_windows.count():
            return
        levels = closed_windows.select(
            *SERIES_KEY_COLUMNS, col("window_end").alias("ts"), "mean"
        ).withColumn("level", level_of("mean", settings, "float"))
        history = levels.unionByName(
            alarm_state.read(before=batch.number), allowMissingColumns=True
        )
        level_runs = batch.cached(
            find_runs(history, SERIES_KEY_COLUMNS, "level", opening=["mean"])
        )
        level = col("level")
        previous_level = coalesce("previous", lit(NORMAL))
        changes = level_runs.filter(
            col("mean").isNotNull() & (level != previous_level)
        ).select(
            *SERIES_KEY_COLUMNS,
            col("start_ts").alias("window_end"),
            "mean",
            severity(previous_level).alias("previous_severity"),
            severity(level).alias("severity"),
        )
        log.append(batch.number, changes)
        active_alarms = level_runs.filter(col("next_ts").isNull() & (level != NORMAL))
        alarm_state.replace(
            batch.number,
            active_alarms.select(
                *SERIES_KEY_COLUMNS, col("end_ts").alias("ts"), "level"
            ),
        )

    return run.each_batch(
        windowed_means(filter_finite(readings).filter(is_monitored(settings))),
        process_batch,
    )


class SilenceMonitor:
    """Detects gaps in which a series reports no finite value for more than ``max_gap`` seconds.

    A gap is logged as soon as the readings or the global watermark reveal it, and again whenever it changes:
    when the sensor resumes, or when an on-time reading shortens or retracts it (``withdrawn``). Readings
    at or before the watermark are diverted as late on arrival.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        path: str,
        max_gap: int = 3 * MINUTE,
        lateness: int = MINUTE,
    ):
        gap_schema = f"{_SERIES_SCHEMA}, last_ts bigint, resumed_ts bigint"
        self.log = AppendTable(
            spark, path, f"{gap_schema}, withdrawn boolean, batch_no bigint"
        )
        self._seen = run.carried(spark, "last_seen", f"{_SERIES_SCHEMA}, ts bigint")
        self._unsettled = run.carried(spark, "unsettled_silences", gap_schema)
        self._run = run
        self._max_pause = max_gap
        self._lateness = lateness

    def start(self, readings: DataFrame) -> StreamingQuery:
        return self._run.each_batch(
            filter_finite(readings).select(*SERIES_KEY_COLUMNS, "ts"), self._handle
        )

    def silences(self) -> DataFrame:
        """Return the latest version of each gap, excluding retractions. Ongoing gaps are measured to the watermark."""
        end_ts = coalesce(
            "resumed_ts", lit(compute_watermark(self._seen.read(), self._lateness))
        )
        return (
            self.log.read()
            .groupBy(*SERIES_KEY_COLUMNS, "last_ts")
            .agg(
                *(
                    max_by(name, "batch_no").alias(name)
                    for name in ("resumed_ts", "withdrawn")
                )
            )
            .filter(~col("withdrawn"))
            .select(
                *SERIES_KEY_COLUMNS,
                "last_ts",
                "resumed_ts",
                seconds_between("last_ts", end_ts).alias("silent_seconds"),
            )
        )

    def _handle(self, batch: MicroBatch) -> None:
        stored_times = self._seen.read(before=batch.number)
        event_times = divert_late_rows(
            batch,
            batch.cached(batch.rows),
            is_after_watermark(compute_watermark(stored_times, self._lateness)),
        ).union(stored_times)
        watermark = compute_watermark(event_times, self._lateness)
        # Keep all timestamps after the watermark and the last one up to it: an on-time reading can follow any of them.
        time_groups = event_times.groupBy(
            *SERIES_KEY_COLUMNS,
            when(is_after_watermark(watermark), col("ts")).alias("ahead"),
        )
        self._seen.replace(
            batch.number, time_groups.agg(F.max("ts").alias("ts")).drop("ahead")
        )

        current_gaps = batch.cached(self._silences(event_times, watermark))
        provisional_gaps = current_gaps.filter(
            col("resumed_ts").isNull()
            | is_after_watermark(watermark, time="resumed_ts")
        )
        self._unsettled.replace(batch.number, provisional_gaps)
        previous_gaps = (
            self._unsettled.read(before=batch.number)
            .withColumn("was", struct("resumed_ts"))
            .drop("resumed_ts")
        )
        changes = (
            current_gaps.withColumn("is", struct("resumed_ts"))
            .join(previous_gaps, [*SERIES_KEY_COLUMNS, "last_ts"], "full")
            .filter(~col("is").eqNullSafe(col("was")))
            .withColumns(
                {
                    "withdrawn": col("is").isNull(),
                    "batch_no": lit(batch.number).cast("long"),
                }
            )
        )
        self.log.append(batch.number, changes.drop("is", "was"))

    def _silences(self, event_times: DataFrame, watermark: int | None) -> DataFrame:
        # A reportable gap cannot fit in a bucket of width max_gap, so only each bucket's min and max matter.
        spans = (
            event_times.groupBy(
                *SERIES_KEY_COLUMNS, floor_to("ts", self._max_pause).alias("bucket")
            )
            .agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
            .withColumn("slice", floor_to("bucket", DAY))
        )
        gaps = find_gaps(spans, SERIES_KEY_COLUMNS, self._max_pause).selectExpr(
            *SERIES_KEY_COLUMNS, "end AS last_ts", "next.start AS resumed_ts"
        )
        return gaps.filter(
            col("resumed_ts").isNotNull()
            | ~is_after_watermark(watermark, self._max_pause + 1, "last_ts")
        )
