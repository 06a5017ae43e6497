"""State for streaming joins: buffered rows that may still match future records."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources.stored import AppendTable
from gaugeline.sources.tables import create_local_dataframe
from gaugeline.streaming.accounting import OutcomeStats
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.watermarks import is_after_watermark

ROWS_TABLE = "backlog"
SPANS_TABLE = "backlog_spans"
_SPANS_SCHEMA = "batch_no bigint, side string, first_ts bigint, last_ts bigint"


class _Span(NamedTuple):
    batch_no: int
    side: str
    first_ts: int
    last_ts: int


class Backlog:
    """Join state buffer. Each micro-batch writes only its own rows and records an event-time span per join side.

    Sides are identified by ``sensor_type``. The watermark trails the slowest of the ``n_sides`` sides by
    ``lateness``, so a single skewed clock cannot advance it. If ``within`` is set, matching rows are at most
    that many seconds apart. A batch and its spans are evicted once no on-time row can match its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        schema: str,
        n_sides: int,
        lateness: int,
        within: int | None,
    ):
        self._rows = AppendTable(
            spark, f"{run.checkpoint}/carried/{ROWS_TABLE}", schema
        )
        self._spans = run.carried(spark, SPANS_TABLE, _SPANS_SCHEMA)
        self._n_sides = n_sides
        self._lateness = lateness
        self._within = within

    def watermark(self, before: int) -> int | None:
        """Return the watermark at the start of batch number ``before``."""
        return self._watermark(self._live(before))

    def read(self) -> DataFrame:
        """Return all buffered rows that have not expired."""
        spans = self._live()
        return self._waiting(self._rows.read({span.batch_no for span in spans}), spans)

    def exchange(
        self,
        batch: MicroBatch,
        new_df: DataFrame,
        outcome_stats: Sequence[OutcomeStats] | None = None,
    ) -> DataFrame | None:
        """Buffer a batch's on-time rows. Return the buffered rows of earlier batches within join range, if any."""
        old_spans = self._live(batch.number)
        new_spans = [
            _Span(batch.number, *time_range)
            for time_range in _time_ranges(new_df, outcome_stats)
        ]
        watermark = self._watermark(old_spans + new_spans)
        tolerance = self._within or 0
        active_spans = [
            span
            for span in old_spans + new_spans
            if watermark is None or span.last_ts + tolerance >= watermark
        ]

        self._rows.release(keep=(span.batch_no for span in old_spans))
        self._rows.append(batch.number, self._waiting(new_df, active_spans))
        self._spans.replace(
            batch.number,
            create_local_dataframe(
                new_df.sparkSession, active_spans, _SPANS_SCHEMA
            ).coalesce(1),
        )
        candidate_batches = {
            span.batch_no
            for span in old_spans
            for new_span in new_spans
            if self._may_meet(span, new_span)
        }
        return (
            self._waiting(self._rows.read(candidate_batches), old_spans)
            if candidate_batches
            else None
        )

    def _live(self, before: int | None = None) -> list[_Span]:
        return [_Span(*row) for row in self._spans.read(before).collect()]

    def _watermark(self, spans: Sequence[_Span]) -> int | None:
        max_ts_by_side = {
            span.side: span.last_ts
            for span in sorted(spans, key=lambda span: span.last_ts)
        }
        return (
            min(max_ts_by_side.values()) - self._lateness
            if len(max_ts_by_side) == self._n_sides
            else None
        )

    def _waiting(self, df: DataFrame, spans: Sequence[_Span]) -> DataFrame:
        return df.filter(is_after_watermark(self._watermark(spans), self._within or 0))

    def _may_meet(self, left: _Span, right: _Span) -> bool:
        return (
            self._within is None
            or max(left.first_ts - right.last_ts, right.first_ts - left.last_ts)
            <= self._within
        )


def _time_ranges(
    df: DataFrame, outcome_stats: Sequence[OutcomeStats] | None
) -> list[tuple[str, int, int]]:
    """Return ``(side, first_ts, last_ts)`` per join side. ``df`` is scanned only if ``outcome_stats`` is ``None``."""
    if outcome_stats is None:
        return df.groupBy("sensor_type").agg(F.min("ts"), F.max("ts")).collect()
    timestamps_by_side = defaultdict(list)
    for stats in outcome_stats:
        timestamps_by_side[stats.sensor_type] += [stats.first_ts, stats.last_ts]
    return [
        (side, min(timestamps), max(timestamps))
        for side, timestamps in timestamps_by_side.items()
    ]
