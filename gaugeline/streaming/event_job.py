"""Generate warning and critical events from a stream, with cooldown state that persists across restarts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    isnull,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import MINUTE, seconds_between, add_seconds
from gaugeline.functions.levels import NORMAL
from gaugeline.functions.lookup import lookup
from gaugeline.model import EVENTS_TOPIC, SERIES_KEY_COLUMNS
from gaugeline.operators.cooldown import (
    COOLDOWN_STATE_SCHEMA,
    get_new_events,
    get_next_cooldown_state,
    resume_cooldown,
)
from gaugeline.operators.events import (
    ARCHIVE_ORDER,
    with_event_details,
    is_monitored,
    classify_readings,
)
from gaugeline.operators.messages import EVENT_FORMAT, encode
from gaugeline.sources.settings import EventSetting, get_debug_sensor_types, enabled
from gaugeline.sources.stored import AppendTable
from gaugeline.streaming.accounting import LATE, divert_late_rows
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.wiring import JobIO, input_routes, print_results

BROKER_ORDER = ("partition_no", "offset_no")


@dataclass(frozen=True)
class Expiry:
    """Late-data and state expiry policy. By default, all readings are evaluated and cooldown state never expires.

    Each sensor type's watermark is its latest event time minus ``lateness`` seconds, and ``drop_late``
    drops readings at or before it. When a series is idle for more than ``idle_seconds``, its cooldown resets
    and its state is evicted. Idle time is measured in event time, or in processing time with ``by_wall_clock``.
    """

    drop_late: bool = False
    idle_seconds: int | None = None
    by_wall_clock: bool = False
    lateness: int = MINUTE

    @property
    def needs_watermark(self) -> bool:
        return self.drop_late or (
            self.idle_seconds is not None and not self.by_wall_clock
        )

    def clock(self) -> Column:
        """Return the timestamp used for expiry. In a stream, the current timestamp is stable across batch retries."""
        return unix_seconds(current_timestamp()) if self.by_wall_clock else col("ts")


NO_EXPIRY = Expiry()


class _CooldownState:
    """Cooldown state for all series, updated once per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        settings: Sequence[EventSetting],
        expiry: Expiry,
    ):
        self._settings, self._expiry = settings, expiry
        self._memory = run.carried(spark, "cooldowns", COOLDOWN_STATE_SCHEMA)
        self._progress = run.carried(spark, "progress", "sensor_type string, ts bigint")

    def advance(
        self,
        batch: MicroBatch,
        readings: DataFrame,
        tiebreakers: Sequence[str],
        cooldown_row_count: int | None = None,
    ) -> DataFrame:
        """Update the state and return new events. ``cooldown_row_count`` is the number of readings with a cooldown."""
        expiry = self._expiry
        classified = classify_readings(
            readings, self._settings, (*tiebreakers, "seen_ts")
        )
        if expiry.needs_watermark:
            self._record_progress(batch, classified)
        is_idle = lit(False)
        if expiry.idle_seconds is not None:
            now = (
                _batch_processing_time(readings)
                if expiry.by_wall_clock
                else self._watermark(before=batch.number + 1)
            )
            # A machine with a lagging clock is always behind the watermark, so measure idle time from arrival.
            classified = classified.withColumn("heard_at", now)
            is_idle = now.isNotNull() & (
                seconds_between(greatest("seen_ts", "heard_at"), now)
                > expiry.idle_seconds
            )
        previous_state = self._memory.read(before=batch.number)
        has_cooldown = col("cooldown").isNotNull()
        resumed = batch.cached(
            resume_cooldown(
                classified.filter(has_cooldown),
                previous_state,
                tiebreakers,
                expiry.idle_seconds,
                cooldown_row_count,
            )
        )
        self._memory.replace(
            batch.number, get_next_cooldown_state(resumed).filter(~is_idle)
        )

        cooldowns_ms = [
            setting.cooldown_ms
            for setting in self._settings
            if setting.cooldown_ms is not None
        ]
        throttled = get_new_events(
            resumed, all_positive=min(cooldowns_ms, default=1) > 0
        )
        unthrottled = classified.filter(
            ~has_cooldown & (col("level") != NORMAL)
        ).select(*throttled.columns)
        return with_event_details(throttled.union(unthrottled), self._settings)

    def in_time(self, batch: MicroBatch) -> Column:
        """Return whether a reading is later than its sensor type's watermark."""
        watermark = self._watermark(before=batch.number)
        return watermark.isNull() | (col("ts") > watermark)

    def _record_progress(self, batch: MicroBatch, readings: DataFrame) -> None:
        event_times = readings.select("sensor_type", "ts").union(
            self._progress.read(before=batch.number)
        )
        self._progress.replace(
            batch.number,
            event_times.groupBy("sensor_type").agg(F.max("ts").alias("ts")),
        )

    def _watermark(self, before: int) -> Column:
        """Return the watermark for each row's sensor type. The collected table has one row per enabled type."""
        max_ts_by_type = dict(self._progress.read(before).collect())
        return add_seconds(
            lookup("sensor_type", max_ts_by_type, "long"), -self._expiry.lateness
        )


def _batch_processing_time(readings: DataFrame) -> Column:
    """Return the processing time shared by all readings in a micro-batch, or null if it is empty."""
    first_row = readings.select("seen_ts").first()
    return lit(first_row and first_row.seen_ts).cast("long")


def start_event_job(
    spark: SparkSession,
    wiring: JobIO,
    run: Run,
    settings: Sequence[EventSetting],
    expiry: Expiry = NO_EXPIRY,
    legacy_units: bool = False,
) -> StreamingQuery:
    """Start the job that reads all enabled sensor topics and publishes events to one topic, keyed by title.

    ``legacy_units`` reproduces deployments that treated epoch seconds as milliseconds, both in the
    cooldown and when computing an event's day.
    """
    wiring = wiring.routed(input_routes(settings))
    schemas = wiring.registry.require([EVENTS_TOPIC])
    if legacy_units:
        settings = [setting.with_legacy_cooldown() for setting in settings]
    cooldown_state = _CooldownState(spark, run, settings, expiry)
    cooldown_types = {
        name
        for name, setting in enabled(settings).items()
        if setting.cooldown_ms is not None
    }

    def process_batch(batch: MicroBatch) -> None:
        def classify_lateness(records: DataFrame) -> DataFrame:
            return records.withColumn(
                "timing", when(~cooldown_state.in_time(batch), LATE)
            )

        columns = (*SERIES_KEY_COLUMNS, "ts", *BROKER_ORDER, "val", "seen_ts")
        reject_reason = when(isnull("val"), "no_measurement")
        readings, outcome_stats = wiring.accept(
            batch,
            *columns,
            fault=reject_reason,
            timing=classify_lateness if expiry.drop_late else None,
        )
        cooldown_row_count = sum(
            stats.record_count
            for stats in outcome_stats
            if stats.sensor_type in cooldown_types
        )
        events = cooldown_state.advance(
            batch, readings, BROKER_ORDER, cooldown_row_count
        ).withColumn("topic", lit(EVENTS_TOPIC))
        if legacy_units:
            events = events.withColumn("epoch_day", col("legacy_day"))
        wiring.publish(batch, encode(events, schemas, EVENT_FORMAT, "title"))
        if debug_types := get_debug_sensor_types(settings):
            debug_events = events.filter(col("sensor_type").isin(debug_types))
            print_results(
                "events", batch, debug_events.select("title", "epoch_day", "is_alert")
            )

    decoded = wiring.decoded(
        spark, list(enabled(settings)), run.checkpoint, allow_loss=True
    )
    return run.each_batch(decoded.withColumn("seen_ts", expiry.clock()), process_batch)


def event_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the event log table: one row per event, including the reading that triggered it."""
    schema = "reading_id bigint, sensor_type string, label string, ts bigint, val double, severity string"
    return AppendTable(spark, path, schema)


def start_event_log(
    readings: DataFrame,
    run: Run,
    log: AppendTable,
    settings: Sequence[EventSetting],
    expiry: Expiry = NO_EXPIRY,
) -> StreamingQuery:
    """Detect events in a stream of decoded readings and append each, with its reading, to an :func:`event_log`."""
    cooldown_state = _CooldownState(readings.sparkSession, run, settings, expiry)
    reading_columns = ("reading_id", *SERIES_KEY_COLUMNS, "ts", "val")

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cached(batch.rows)
        if expiry.drop_late:
            batch_df = divert_late_rows(batch, batch_df, cooldown_state.in_time(batch))
        log.append(
            batch.number,
            cooldown_state.advance(batch, batch_df, ARCHIVE_ORDER).select(
                *reading_columns, "severity"
            ),
        )

    monitored = readings.filter(is_monitored(settings))
    return run.each_batch(
        monitored.select(*reading_columns, expiry.clock().alias("seen_ts")),
        process_batch,
    )
