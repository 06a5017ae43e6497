"""Health reports on raw topic records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, substring, unix_millis, when

from gaugeline.functions.clock import floor_to
from gaugeline.functions.frames import HEADER_BYTES, frame_error, frame_schema_id
from gaugeline.operators.messages import registered_schema_version
from gaugeline.operators.runs import find_gaps
from gaugeline.sources.registry import SchemaRegistry

TOPIC_PARTITION_KEY = ("topic", "partition_no")


def find_missing_offsets(
    records: DataFrame, offsets_per_slice: int = 1 << 16
) -> DataFrame:
    """Find missing offset ranges in each topic partition. A task sorts ``offsets_per_slice`` offsets at a time."""
    spans = records.select(
        *TOPIC_PARTITION_KEY,
        floor_to("offset_no", offsets_per_slice).alias("slice"),
        col("offset_no").alias("start"),
        col("offset_no").alias("end"),
        unix_millis("broker_time").alias("arrived_ms"),
    )
    next_offset = col("next.start")
    return (
        find_gaps(spans, TOPIC_PARTITION_KEY, longer_than=1, carry=["arrived_ms"])
        .filter(next_offset.isNotNull())
        .select(
            *TOPIC_PARTITION_KEY,
            (col("end") + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - col("end") - 1).alias("missing_count"),
            col("arrived_ms").alias("before_ms"),
            col("next.arrived_ms").alias("after_ms"),
        )
    )


def summarize_schema_usage(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Summarize the schema IDs used in each topic's frames, along with their registry status."""
    is_registered = col("version_no").isNotNull()
    is_latest = col("schema_no").isin(
        [version.schema_no for version in registry.newest().values()]
    )
    return (
        records.filter(frame_error("record_value").isNull())
        .groupBy("topic", substring("record_value", 1, HEADER_BYTES).alias("header"))
        .agg(
            count("*").alias("record_count"),
            F.sum(length("record_value")).alias("total_bytes"),
            unix_millis(F.max("broker_time")).alias("last_seen_ms"),
        )
        .withColumn("schema_no", frame_schema_id("header"))
        .withColumn("version_no", registered_schema_version(registry))
        .select(
            "topic",
            "schema_no",
            "version_no",
            when(is_registered & is_latest, "newest")
            .when(is_registered, "outdated")
            .otherwise("unregistered")
            .alias("standing"),
            "record_count",
            "total_bytes",
            "last_seen_ms",
        )
    )
