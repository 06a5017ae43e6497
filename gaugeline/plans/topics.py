"""Queries on the raw topics: decoding, encoding, archiving and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from gaugeline.functions.values import utf8_text
from gaugeline.operators import messages, topic_audit
from gaugeline.plans.rehearsal import RECORDS_CUTOFF, StreamingJobHarness
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.registry import SchemaRegistry, read_registry
from gaugeline.sources.tables import materialize, read_table, write_table
from gaugeline.sources.topics import RECORD_SCHEMA, FolderTopics
from gaugeline.streaming.archive import (
    archive_table,
    ledger_table,
    start_archiver,
    start_ledger,
)


def decode_sensor_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid records of a topic dump into one flat table of readings."""
    records = read_table(spark, data_dir, "topic_records")
    return materialize(
        messages.decode_valid_records(records, read_registry(spark, data_dir)),
        "decoded-readings",
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine undecodable records with their raw bytes and return the rejection reason for each."""
    quarantined_df = _quarantine_records(
        spark, data_dir, read_registry(spark, data_dir), output
    )
    return quarantined_df.select(
        *messages.RECORD_ID, length("record_value").alias("value_bytes"), "reason"
    )


def decode_by_writer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record with the writer schema its header identifies, recovering data from outdated gateways."""
    return messages.decode_with_writer_schema(
        read_table(spark, data_dir, "topic_records"), read_registry(spark, data_dir)
    )


def recover_outdated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish quarantined records from outdated gateways with the latest schema so the jobs can read them."""
    registry = read_registry(spark, data_dir)
    topics = FolderTopics(new_run_folder(spark, "recovered-topics"))
    records = messages.upgrade_quarantined_records(
        _quarantine_records(spark, data_dir, registry), registry
    )
    topics.publish(records, producer="recovery", batch_no=0)
    published_df = topics.read(
        spark, f"{RECORD_SCHEMA}, source_partition bigint, source_offset bigint"
    )
    return messages.decode(published_df, registry.newest()).select(
        "topic",
        "source_partition",
        "source_offset",
        utf8_text("record_key").alias("record_key"),
        "label",
        "ts",
        "val",
    )


def encode_sensor_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive as framed records that the jobs can consume, and return their values as hex."""
    topics = FolderTopics(output or new_run_folder(spark, "replayed-topics"))
    records = messages.encode_readings(
        read_table(spark, data_dir, "sensor_readings"), read_registry(spark, data_dir)
    )
    topics.publish(records, producer="archive", batch_no=0)
    return topics.read(spark, f"{RECORD_SCHEMA}, reading_id bigint").select(
        "reading_id",
        col("topic").alias("out_topic"),
        col("record_key").cast("string"),
        F.hex("record_value").alias("value_hex"),
    )


def stream_archive_topics(
    spark: SparkSession, data_dir: str, cutoff: int = RECORDS_CUTOFF
) -> DataFrame:
    """Archive the topics across a restart and return the deduplicated readings with their copy counts."""
    job = StreamingJobHarness(spark, data_dir, "archive", "topic_records", cutoff)
    archive = archive_table(spark, job.output)
    job.perform(lambda: start_archiver(spark, job.wiring(), job.run, archive))
    return archive.read()


def stream_start_at_latest(
    spark: SparkSession, data_dir: str, cutoff: int = RECORDS_CUTOFF
) -> DataFrame:
    """Summarize the records consumed per partition when starting from the latest offsets as of ``cutoff``."""
    job = StreamingJobHarness(spark, data_dir, "ledger", "topic_records", cutoff)
    ledger = ledger_table(spark, job.output)
    job.perform(
        lambda: start_ledger(spark, job.wiring(start_at_latest=True), job.run, ledger)
    )
    return ledger.read()


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return topic_audit.find_missing_offsets(
        read_table(spark, data_dir, "topic_records")
    )


def schema_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which schema versions the producers actually use."""
    return topic_audit.summarize_schema_usage(
        read_table(spark, data_dir, "topic_records"), read_registry(spark, data_dir)
    )


def _quarantine_records(
    spark: SparkSession,
    data_dir: str,
    registry: SchemaRegistry,
    output: str | None = None,
) -> DataFrame:
    decoded_df = messages.decode(
        read_table(spark, data_dir, "topic_records"), registry.newest()
    )
    return write_table(
        messages.select_rejected_records(decoded_df),
        output or new_run_folder(spark, "quarantine"),
    )
