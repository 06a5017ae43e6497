"""Streaming joins of the four main sensors on the record key.

Three chained stream-stream joins would store every reading up to three times, could not split a hot
key, and would never evict state without a time bound. Instead, readings that may still match are
buffered in a backlog, and each micro-batch runs the batch join over the keys it contains.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import MINUTE
from gaugeline.model import MAIN_TYPES, ConfigError
from gaugeline.operators.cycles import (
    CYCLE_SECONDS,
    join_cycles,
    filter_joinable_readings,
    cast_values_to_float,
    join_nearest_readings,
)
from gaugeline.operators.skew import join_many_to_one
from gaugeline.sources.stored import AppendTable
from gaugeline.streaming.accounting import OutcomeStats, divert_late_rows
from gaugeline.streaming.backlog import Backlog
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.watermarks import is_after_watermark, compute_watermark

JOIN_LATENESS = 3 * MINUTE
JOINED_COLUMNS = ("sensor_type", "record_key", "label", "ts", "val")

_VALUES_SCHEMA = ", ".join(f"{name} float" for name in MAIN_TYPES)


@dataclass(frozen=True)
class JoinBounds:
    """Time bounds for the cycle join, in seconds.

    ``within``, if set, is the maximum time difference from the pressure reading. The watermark trails the
    slowest of the four sensor types by ``lateness``, so no data is lost while one of them is idle.
    """

    within: int | None = None
    lateness: int = JOIN_LATENESS

    def __post_init__(self):
        if self.lateness <= 0:
            raise ConfigError("the key join's lateness must be positive")


ANY_DISTANCE = JoinBounds()
ONE_CYCLE = JoinBounds(within=CYCLE_SECONDS)


class CycleJoin:
    """An incremental inner join that emits each combination once, in the micro-batch that completes it."""

    def __init__(
        self, spark: SparkSession, run: Run, key_type: str, bounds: JoinBounds
    ):
        schema = f"sensor_type string, record_key {key_type}, label string, ts bigint, val double"
        self.waiting = Backlog(
            spark, run, schema, len(MAIN_TYPES), bounds.lateness, bounds.within
        )
        self._within = bounds.within

    def advance(
        self,
        batch: MicroBatch,
        readings: DataFrame,
        outcome_stats: Sequence[OutcomeStats] | None = None,
    ) -> DataFrame:
        """Buffer ``readings`` and return the cycles they complete. All must be later than the backlog's watermark."""
        join_input = readings.withColumn("fresh", lit(True))
        if (
            buffered := self.waiting.exchange(batch, readings, outcome_stats)
        ) is not None:
            candidates = join_many_to_one(
                buffered,
                filter_joinable_readings(readings).select("record_key").distinct(),
                ["record_key"],
            )
            join_input = join_input.unionByName(
                batch.cached(candidates).withColumn("fresh", lit(False))
            )
        return cast_values_to_float(
            join_cycles(join_input, self._within, involving=col("fresh"))
        )


def cycle_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the cycle log table: one row per joined cycle."""
    return AppendTable(
        spark, path, f"record_key string, label string, ts bigint, {_VALUES_SCHEMA}"
    )


def start_bounded_join(
    readings: DataFrame, run: Run, log: AppendTable, bounds: JoinBounds = ONE_CYCLE
) -> StreamingQuery:
    """Join readings within ``bounds`` of their pressure reading and append the cycles to a :func:`cycle_log`."""
    join = CycleJoin(readings.sparkSession, run, "string", bounds)

    def process_batch(batch: MicroBatch) -> None:
        on_time_readings = divert_late_rows(
            batch,
            batch.cached(batch.rows),
            is_after_watermark(join.waiting.watermark(before=batch.number)),
        )
        log.append(batch.number, join.advance(batch, on_time_readings))

    return run.each_batch(
        readings.filter(col("sensor_type").isin(*MAIN_TYPES)).select(*JOINED_COLUMNS),
        process_batch,
    )


class PartialJoin:
    """A left outer join that emits each pressure reading with its matches once no more can arrive.

    The watermark trails the latest reading of any type, so a sensor that never reports does not block
    output. Readings at or before the watermark are excluded on arrival.
    """

    _FINAL_BATCH = -1

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        path: str,
        within: int = CYCLE_SECONDS,
        lateness: int = JOIN_LATENESS,
    ):
        base_schema = "reading_id bigint, record_key string, label string, ts bigint"
        self.log = AppendTable(
            spark, path, f"{base_schema}, {_VALUES_SCHEMA}, partner_count int"
        )
        self.waiting = run.carried(
            spark, "waiting_readings", f"{base_schema}, sensor_type string, val double"
        )
        self._run = run
        self._within = within
        self._lateness = lateness

    def start(self, readings: DataFrame) -> StreamingQuery:
        main_readings = readings.filter(col("sensor_type").isin(*MAIN_TYPES))
        return self._run.each_batch(
            main_readings.select("reading_id", *JOINED_COLUMNS), self._handle
        )

    def finish(self) -> None:
        """Flush the pending pressure readings and permanently close the join."""
        buffered = self.waiting.read()
        is_pending = is_after_watermark(
            compute_watermark(buffered, self._lateness), self._within
        )
        self.log.append(
            self._FINAL_BATCH,
            join_nearest_readings(buffered, self._within).filter(is_pending),
        )

    def _handle(self, batch: MicroBatch) -> None:
        if self.log.has(self._FINAL_BATCH):
            raise RuntimeError("this join was finished and takes no more readings")
        buffered = self.waiting.read(before=batch.number)
        previous_watermark = compute_watermark(buffered, self._lateness)
        join_input = divert_late_rows(
            batch, batch.cached(batch.rows), is_after_watermark(previous_watermark)
        ).unionByName(buffered)
        watermark = compute_watermark(join_input, self._lateness)
        should_emit = is_after_watermark(
            previous_watermark, self._within
        ) & ~is_after_watermark(watermark, self._within)
        self.log.append(
            batch.number,
            join_nearest_readings(join_input, self._within).filter(should_emit),
        )
        self.waiting.replace(
            batch.number,
            join_input.filter(is_after_watermark(watermark, 2 * self._within)),
        )
