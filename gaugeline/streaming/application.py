"""Run all enabled jobs concurrently in one Spark application."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from gaugeline.config import AppConfig
from gaugeline.ml.shelf import ModelShelf
from gaugeline.model import EVENTS_TOPIC, MAIN_TYPES, PERFORMANCE_TOPIC, ConfigError
from gaugeline.operators.means import SlidingWindow, configured_window
from gaugeline.operators.messages import extract_message_timestamps
from gaugeline.sources.registry import read_registry
from gaugeline.sources.settings import (
    enabled,
    read_event_settings,
    read_mean_settings,
    find_settings_errors,
)
from gaugeline.sources.tables import stream_table, table_path
from gaugeline.sources.topics import FolderTopics, KafkaTopics
from gaugeline.streaming.archive import archive_table, start_archiver
from gaugeline.streaming.equipment_job import ENRICHED_TOPICS, start_equipment_job
from gaugeline.streaming.event_job import Expiry, start_event_job
from gaugeline.streaming.joins import JoinBounds
from gaugeline.streaming.mean_job import output_schemas, start_mean_job
from gaugeline.streaming.reaction_job import INLET, OUTLET, start_reaction_job
from gaugeline.streaming.retraining_job import start_retraining_job, retraining_log
from gaugeline.streaming.runner import Run, run_concurrent_queries
from gaugeline.streaming.wiring import TopicRoute, JobIO, input_routes

QueryStarter = Callable[[], StreamingQuery]


class Application:
    """Runs the enabled jobs. Settings, schemas and the model are validated on construction, before any job starts."""

    def __init__(self, spark: SparkSession, config: AppConfig):
        _raise_if_invalid("configuration", list(config.problems()))
        self._spark, self._config = spark, config
        self._registry = read_registry(spark, config.data_dir)
        if kafka := config.kafka:
            self._source = KafkaTopics(
                kafka.bootstrap_servers,
                config.start_at_latest,
                kafka.names,
                kafka.options,
            )
            self._sink = self._source
        else:
            records_path = table_path(config.data_dir, "topic_records")
            self._source = FolderTopics(
                records_path, config.start_at_latest, config.max_files_per_batch
            )
            self._sink = FolderTopics(f"{config.work_dir}/topics")
        job_builders = {
            "events": self._events,
            "mean": self._mean,
            "equipment": self._equipment,
            "reaction": self._reaction,
            "archive": self._archive,
            "retraining": self._retraining,
        }
        starters = {
            name: build()
            for name, build in job_builders.items()
            if getattr(config, name).enabled
        }
        self.jobs: dict[str, QueryStarter] = {
            name: starter for name, starter in starters.items() if starter
        }

    def run(self) -> None:
        """Run until all jobs terminate. If one fails, stop the others and raise its error."""
        run_concurrent_queries(self.jobs.values())

    def report(self) -> DataFrame:
        """Return the record count and timestamp range per topic and schema for the file-based output topics."""
        published_df = FolderTopics(f"{self._config.work_dir}/topics").read(self._spark)
        return (
            extract_message_timestamps(published_df, self._registry)
            .groupBy(col("topic").alias("out_topic"), "schema_no")
            .agg(
                count("*").alias("record_count"),
                F.min("stamp").alias("first_stamp"),
                F.max("stamp").alias("last_stamp"),
            )
        )

    def _events(self) -> QueryStarter | None:
        config = self._config.events
        settings = config.sensors
        if settings is None:
            settings = read_event_settings(self._spark, self._config.data_dir)
        _raise_if_invalid("event settings", list(find_settings_errors(settings)))
        if not enabled(settings):
            return None
        wiring = self._wiring(
            "events",
            {**input_routes(settings), EVENTS_TOPIC: TopicRoute(config.result_topic)},
        )
        wiring.registry.require([EVENTS_TOPIC])
        wiring.report_missing_schemas("events", list(enabled(settings)))
        if config.fill_defaults:
            settings = [
                setting.with_defaults(config.default_cooldown_ms)
                for setting in settings
            ]
        expiry = Expiry(
            config.drop_late,
            config.idle_seconds,
            config.idle_by_wall_clock,
            config.lateness_seconds,
        )
        return self._topic_job(
            "events", start_event_job, wiring, settings, expiry, config.legacy_units
        )

    def _mean(self) -> QueryStarter | None:
        config = self._config.mean
        settings = config.sensors
        if settings is None:
            settings = read_mean_settings(self._spark, self._config.data_dir)
        _raise_if_invalid("mean settings", list(find_settings_errors(settings)))
        wiring = self._wiring("mean", input_routes(settings))
        wiring.report_missing_schemas("mean", list(enabled(settings)))
        if not output_schemas(wiring.registry, settings):
            return None
        if config.own_windows:
            window = configured_window(settings, config.step_seconds)
        else:
            window = SlidingWindow(config.window_seconds, config.step_seconds)
        options = config.lateness_seconds, config.topic_per_label
        return self._topic_job(
            "mean", start_mean_job, wiring, settings, window, *options
        )

    def _equipment(self) -> QueryStarter:
        config = self._config.equipment
        routes = {
            name: TopicRoute(config.topics.get(name), config.subjects.get(name))
            for name in MAIN_TYPES
        }
        wiring = self._wiring("equipment", routes)
        wiring.registry.require([*MAIN_TYPES, *ENRICHED_TOPICS.values()])
        model_registry = ModelShelf(self._spark, config.model_path)
        model_registry.current()
        bounds = JoinBounds(config.within_seconds, config.lateness_seconds)
        return self._topic_job(
            "equipment",
            start_equipment_job,
            wiring,
            model_registry,
            bounds,
            config.debug_enabled,
        )

    def _reaction(self) -> QueryStarter:
        config = self._config.reaction
        routes = {
            INLET: TopicRoute(config.inlet_topic, config.subject),
            OUTLET: TopicRoute(config.outlet_topic, config.subject),
        }
        wiring = self._wiring(
            "reaction", {**routes, PERFORMANCE_TOPIC: TopicRoute(config.result_topic)}
        )
        wiring.registry.require(
            [PERFORMANCE_TOPIC, *(routes if config.inlet_topic else ())]
        )
        table_streams = (
            stream_table(self._spark, self._config.data_dir, name)
            for name in (INLET, OUTLET)
        )
        return self._topic_job(
            "reaction",
            start_reaction_job,
            wiring,
            within=config.window_ms // 1000,
            lateness=config.lateness_seconds,
            debug=config.debug_enabled,
            feeds=None if config.inlet_topic else tuple(table_streams),
        )

    def _archive(self) -> QueryStarter:
        config = self._config.archive
        self._registry.require(config.topics)
        table = archive_table(self._spark, f"{self._config.work_dir}/archive")
        wiring = self._wiring("archive", {})
        return self._topic_job(
            "archive", start_archiver, wiring, table, config.topics, config.part_seconds
        )

    def _retraining(self) -> QueryStarter:
        return partial(
            start_retraining_job,
            stream_table(self._spark, self._config.data_dir, "inspections"),
            self._run("retraining"),
            ModelShelf(self._spark, self._config.equipment.model_path),
            retraining_log(self._spark, f"{self._config.work_dir}/model_trials"),
            self._config.retraining.held_out_share,
        )

    def _wiring(self, job_name: str, routes: dict[str, TopicRoute]) -> JobIO:
        quarantine_path = f"{self._config.work_dir}/quarantine/{job_name}"
        return JobIO(self._source, self._sink, self._registry, quarantine_path).routed(
            routes
        )

    def _topic_job(
        self,
        job_name: str,
        start_job: Callable[..., StreamingQuery],
        wiring: JobIO,
        *args,
        **kwargs,
    ) -> QueryStarter:
        return partial(
            start_job, self._spark, wiring, self._run(job_name), *args, **kwargs
        )

    def _run(self, job_name: str) -> Run:
        interval = self._config.interval_seconds
        if interval is not None:
            interval = getattr(
                getattr(self._config, job_name), "interval_seconds", interval
            )
        return Run(f"{self._config.work_dir}/checkpoints/{job_name}", interval)


def _raise_if_invalid(config_name: str, errors: list[str]) -> None:
    if errors:
        raise ConfigError(f"invalid {config_name}: {'; '.join(errors)}")
