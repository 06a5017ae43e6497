"""Shared I/O for topic jobs: input decoding, record accounting and output framing."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gaugeline.functions.clock import is_in_safe_range
from gaugeline.model import ConfigError
from gaugeline.operators.messages import (
    READING_FORMAT,
    RECORD_ID,
    decode,
    select_rejected_records,
)
from gaugeline.sources.registry import SUBJECT_SUFFIX, MessageFormat, SchemaRegistry
from gaugeline.sources.settings import EventSetting, MeanSetting, enabled
from gaugeline.sources.stored import AppendTable
from gaugeline.sources.topics import (
    RECORD_SCHEMA,
    TopicSink,
    TopicSource,
    renamed_topic,
)
from gaugeline.streaming.accounting import (
    ACCEPTED,
    FILTERED,
    LATE,
    PARTLY_LATE,
    UNREADABLE,
    OutcomeStats,
    write_record_counts,
    filter_late_records,
    write_late_rows,
)
from gaugeline.streaming.runner import MicroBatch
from gaugeline.streaming.watermarks import is_after_watermark

DEBUG_ROWS = 20

# Adds a ``timing`` column: late, partly late, or null for on-time records.
LatenessClassifier = Callable[[DataFrame], DataFrame]


class TopicRoute(NamedTuple):
    """Optional overrides for a topic's physical name and schema subject."""

    topic: str | None = None
    subject: str | None = None


class AcceptedRecords(NamedTuple):
    """Rows for a job to process. ``tallies`` provides their counts and timestamp stats without an extra scan."""

    rows: DataFrame
    tallies: list[OutcomeStats]


def input_routes(
    settings: Sequence[MeanSetting] | Sequence[EventSetting],
) -> dict[str, TopicRoute]:
    """Return the input topic route for each enabled sensor type."""
    return {
        name: TopicRoute(setting.input_topic, setting.subject)
        for name, setting in enabled(settings).items()
    }


def make_lateness_classifier(watermark: int | None) -> LatenessClassifier:
    """Build a lateness classifier for a job with a single watermark."""
    return lambda df: df.withColumn(
        "timing", when(~is_after_watermark(watermark), LATE)
    )


@dataclass(frozen=True)
class JobIO:
    """A job's topic source and sink, schema registry and quarantine path.

    Jobs refer to input topics by sensor type. ``names`` maps logical to physical topic names where they differ.
    """

    source: TopicSource
    sink: TopicSink
    registry: SchemaRegistry
    quarantine_path: str
    names: Mapping[str, str] = field(default_factory=dict)

    def routed(self, routes: Mapping[str, TopicRoute]) -> Self:
        """Return a copy with ``routes`` applied. A renamed topic defaults to its own subject, if registered."""
        names = {
            **self.names,
            **{name: route.topic for name, route in routes.items() if route.topic},
        }
        physical_topics = [names.get(name, name) for name in {*names, *routes}]
        if duplicates := sorted(
            {topic for topic in physical_topics if physical_topics.count(topic) > 1}
        ):
            raise ConfigError(f"a job is given the topic {', '.join(duplicates)} twice")
        defaults = {
            name: topic + SUBJECT_SUFFIX
            for name, topic in names.items()
            if self.registry.newest([topic])
        }
        subjects = {
            name: subject
            for name, route in routes.items()
            if (subject := route.subject or defaults.get(name))
        }
        return replace(
            self, names=names, registry=self.registry.with_subjects(subjects)
        )

    def report_missing_schemas(self, job: str, topics: Sequence[str]) -> None:
        """Log a warning for each input topic without a schema, since all its records will be quarantined."""
        for topic in sorted(set(topics) - self.registry.newest(topics).keys()):
            logging.getLogger(__name__).warning(
                "%s job: %s is enabled but has no schema", job, topic
            )

    def decoded(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None,
        checkpoint: str,
        allow_loss: bool = False,
        message: MessageFormat = READING_FORMAT,
    ) -> DataFrame:
        """Decode sensor topics into a stream of readings, setting ``reason`` on records that fail to decode."""
        physical_topics = (
            None
            if topics is None
            else [self.names.get(topic, topic) for topic in topics]
        )
        schemas = {
            self.names.get(topic, topic): schema
            for topic, schema in self.registry.newest(topics).items()
        }
        decoded_df = decode(
            self.source.subscribe(spark, physical_topics, checkpoint, allow_loss),
            schemas,
            message,
        )
        return decoded_df.withColumn(
            "sensor_type",
            renamed_topic({topic: name for name, topic in self.names.items()}),
        )

    def quarantine(self, spark: SparkSession) -> AppendTable:
        return AppendTable(
            spark, self.quarantine_path, f"{RECORD_SCHEMA}, reason string"
        )

    def accept(
        self,
        batch: MicroBatch,
        *columns: str,
        wanted: Column | bool = True,
        fault: Column | None = None,
        timing: LatenessClassifier | None = None,
        keep_late: bool = False,
    ) -> AcceptedRecords:
        """Write outcome counts for a decoded micro-batch and return ``columns`` of its valid, non-late records.

        Records are quarantined if they are unreadable, have a ``fault``, or have an out-of-range timestamp.
        The last two count as filtered, as do records not matching ``wanted``, which the caller must drop itself.
        Late records are written separately. A job that ignores them anyway can set ``keep_late`` to avoid
        computing ``timing`` on the returned rows. The batch is decoded once, and only required columns are cached.
        """
        reason = coalesce(
            "reason", lit(fault), when(~is_in_safe_range("ts"), "bad_time")
        )
        is_accepted = lit(wanted) & reason.isNull()
        outcome = (
            when(col("reason").isNotNull(), UNREADABLE)
            .when(is_accepted, ACCEPTED)
            .otherwise(FILTERED)
        )
        validated_df = batch.rows.withColumns({"reason": reason, "outcome": outcome})
        rejected_record = when(
            col("reason").isNotNull(),
            struct(*select_rejected_records(validated_df).columns),
        )
        required_columns = dict.fromkeys([*RECORD_ID, *columns, "sensor_type", "ts"])
        cached_df = batch.cached(
            validated_df.select(
                *required_columns, "outcome", rejected_record.alias("bad")
            )
        )
        self.quarantine(cached_df.sparkSession).append(
            batch.number, cached_df.filter("bad IS NOT NULL").select("bad.*")
        )

        classified_df = cached_df
        outcome = col("outcome")
        if timing:
            lateness = when(outcome == ACCEPTED, col("timing"))
            classified_df = timing(cached_df).withColumn(
                "outcome", coalesce(lateness, outcome)
            )
        outcome_stats = write_record_counts(
            batch, classified_df.withColumn("quarantined", col("bad").isNotNull())
        )
        if timing:
            write_late_rows(
                batch,
                filter_late_records(classified_df, outcome_stats).drop("bad", "timing"),
            )
        output_df = cached_df if keep_late else classified_df.filter(outcome != LATE)
        return AcceptedRecords(
            output_df.filter(col("bad").isNull()).select(*columns),
            [
                stats
                for stats in outcome_stats
                if not stats.quarantined and (keep_late or stats.outcome != LATE)
            ],
        )

    def publish(self, batch: MicroBatch, records: DataFrame) -> None:
        self.sink.publish(
            records.withColumn("topic", renamed_topic(self.names)),
            batch.producer,
            batch.number,
        )


def print_results(job: str, batch: MicroBatch, results: DataFrame) -> None:
    """Print the first rows published by a micro-batch, like the console sink."""
    print(f"{job}: batch {batch.number}")
    results.show(DEBUG_ROWS, truncate=False)
