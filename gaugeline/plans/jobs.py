"""End-to-end runs of the plant's streaming jobs. Each query returns its job's decoded output."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugeline.config import AppConfig, EquipmentConfig
from gaugeline.ml.shelf import ModelShelf
from gaugeline.operators.messages import (
    ENRICHED_FORMAT,
    EVENT_FORMAT,
    MEAN_FORMAT,
    PERFORMANCE_FORMAT,
)
from gaugeline.operators.reaction import PAIR_SECONDS, Formula, ammonia_yield
from gaugeline.plans.rehearsal import (
    INSPECTIONS_CUTOFF,
    RECORDS_CUTOFF,
    StreamingJobHarness,
)
from gaugeline.plans.saved_model import train_and_save_model
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.settings import read_event_settings, read_mean_settings
from gaugeline.sources.tables import stream_table
from gaugeline.sources.topics import RECORD_SCHEMA
from gaugeline.streaming.accounting import record_counts_table
from gaugeline.streaming.application import Application
from gaugeline.streaming.equipment_job import start_equipment_job
from gaugeline.streaming.event_job import start_event_job
from gaugeline.streaming.mean_job import start_mean_job
from gaugeline.streaming.reaction_job import SAMPLE_LATENESS, start_reaction_job
from gaugeline.streaming.retraining_job import start_retraining_job, retraining_log


def mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-minute sliding-window means for the configured machines from the sensor topics."""
    means = _run_means_job(spark, data_dir).published(MEAN_FORMAT)
    return means.select(
        "out_topic", "label", "window_end", "record_key", "mean", "reading_count"
    )


def mean_job_restart(
    spark: SparkSession, data_dir: str, cutoff: int = RECORDS_CUTOFF
) -> DataFrame:
    """Run the mean job across a restart. Open windows are restored and closed windows stay closed."""
    means = _run_means_job(spark, data_dir, cutoff).published(MEAN_FORMAT)
    return means.select(
        "out_topic", "label", "window_end", "run_no", "mean", "reading_count"
    )


def event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning and critical events from all sensor topics, with cooldowns applied."""
    return (
        _events(spark, data_dir)
        .published(EVENT_FORMAT)
        .select("title", "epoch_day", "is_alert")
    )


def event_job_restart(
    spark: SparkSession, data_dir: str, cutoff: int = RECORDS_CUTOFF
) -> DataFrame:
    """Run the event job across a restart. Cooldown state is restored and late readings are still evaluated."""
    return (
        _events(spark, data_dir, cutoff)
        .published(EVENT_FORMAT)
        .select("run_no", "title", "epoch_day", "is_alert")
    )


def equipment_state_job(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Join the four main topics on the record key and enrich them with the predicted equipment state."""
    enriched_df = _run_equipment_job(spark, data_dir, model_path).published(
        ENRICHED_FORMAT
    )
    return enriched_df.select("out_topic", "label", "ts", "val", "predicted_state")


def equipment_state_job_restart(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    cutoff: int = RECORDS_CUTOFF,
) -> DataFrame:
    """Run the equipment job across a restart. Join state is restored, with three minutes of allowed lateness."""
    enriched_df = _run_equipment_job(spark, data_dir, model_path, cutoff).published(
        ENRICHED_FORMAT
    )
    return enriched_df.select("run_no", "out_topic", "label", "ts", "val")


def reaction_performance_job(
    spark: SparkSession,
    data_dir: str,
    within: int = PAIR_SECONDS,
    formula: Formula = ammonia_yield,
    lateness: int = SAMPLE_LATENESS,
    debug: bool = False,
) -> DataFrame:
    """Compute the efficiency of each pair of reactor inlet and outlet samples up to ``within`` seconds apart."""
    harness = StreamingJobHarness(spark, data_dir, "reaction", "reactor_inlet")
    streams = harness.stream(), stream_table(spark, data_dir, "reactor_outlet")
    harness.perform(
        lambda: start_reaction_job(
            spark,
            harness.wiring(),
            harness.run,
            within,
            formula,
            lateness,
            debug,
            streams,
        )
    )
    output_df = harness.published(
        PERFORMANCE_FORMAT, f"{RECORD_SCHEMA}, inlet_id bigint, outlet_id bigint"
    )
    return output_df.select("label", "inlet_id", "outlet_id", "ts", "efficiency")


def run_enabled_jobs(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run the event, mean and equipment jobs together, and return a summary of each output topic."""
    config = AppConfig(
        data_dir, new_run_folder(spark, "application"), start_at_latest=False
    )
    if model_path is None:
        # Fail fast on invalid settings before spending time on model training.
        Application(spark, replace(config, equipment=EquipmentConfig(enabled=False)))
        model_path = train_and_save_model(spark, data_dir)
    equipment_config = EquipmentConfig(model_path=model_path, debug_enabled=True)
    application = Application(spark, replace(config, equipment=equipment_config))
    application.run()
    return application.report()


def job_record_accounting(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    cutoff: int = RECORDS_CUTOFF,
) -> DataFrame:
    """Return the mean, event and equipment jobs' reported record counts by outcome, before and after a restart."""
    harnesses = (
        _run_means_job(spark, data_dir, cutoff),
        _events(spark, data_dir, cutoff),
        _run_equipment_job(spark, data_dir, model_path, cutoff),
    )
    counts = reduce(
        DataFrame.union,
        (record_counts_table(spark, harness.run).read() for harness in harnesses),
    )
    return counts.selectExpr(
        "job_name", "int(batch_no + 1) AS run_no", "topic", "outcome", "record_count"
    )


def retrain_and_swap_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = RECORDS_CUTOFF,
    inspections_cutoff: int = INSPECTIONS_CUTOFF,
) -> DataFrame:
    """Hot-swap a retrained model into the equipment job and return each record with its ``model_version``.

    Inspections and topic records each arrive in two interleaved batches. The equipment job starts with
    a model trained on the first inspection batch and keeps running while the second triggers retraining.
    """
    training_harness = StreamingJobHarness(
        spark, data_dir, "retraining", "inspections", inspections_cutoff
    )
    scoring_harness = StreamingJobHarness(
        spark, data_dir, "equipment", "topic_records", cutoff
    )
    registry = ModelShelf(spark, f"{training_harness.folder}/models")
    log = retraining_log(spark, training_harness.output)
    inspection_batches = training_harness.deliveries()
    record_batches = scoring_harness.deliveries()

    def retrain() -> None:
        next(inspection_batches, None)
        start_retraining_job(
            training_harness.stream(), training_harness.run, registry, log
        ).awaitTermination()

    retrain()
    if registry.version() is None:
        # The first batch had no usable training data, and the equipment job cannot start without a model.
        retrain()
    next(record_batches)
    query = start_equipment_job(
        spark,
        scoring_harness.wiring(),
        replace(scoring_harness.run, interval_seconds=0.2),
        registry,
    )
    try:
        query.processAllAvailable()
        retrain()
        next(record_batches)
        # Wait twice: the first call may return based on a source listing that started before the batch arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    output_df = scoring_harness.published(
        ENRICHED_FORMAT, f"{RECORD_SCHEMA}, model_version int"
    )
    return output_df.select(
        "out_topic", "label", "ts", "val", "predicted_state", "model_version"
    )


def _run_means_job(
    spark: SparkSession, data_dir: str, cutoff: int | None = None
) -> StreamingJobHarness:
    harness = StreamingJobHarness(spark, data_dir, "mean", "topic_records", cutoff)
    settings = read_mean_settings(spark, data_dir)
    harness.perform(
        lambda: start_mean_job(spark, harness.wiring(), harness.run, settings)
    )
    return harness


def _events(
    spark: SparkSession, data_dir: str, cutoff: int | None = None
) -> StreamingJobHarness:
    harness = StreamingJobHarness(spark, data_dir, "event", "topic_records", cutoff)
    settings = read_event_settings(spark, data_dir)
    harness.perform(
        lambda: start_event_job(spark, harness.wiring(), harness.run, settings)
    )
    return harness


def _run_equipment_job(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None,
    cutoff: int | None = None,
) -> StreamingJobHarness:
    harness = StreamingJobHarness(spark, data_dir, "equipment", "topic_records", cutoff)
    registry = ModelShelf(spark, model_path or train_and_save_model(spark, data_dir))
    harness.perform(
        lambda: start_equipment_job(
            spark, harness.wiring(), harness.run, registry, debug=True
        )
    )
    return harness
