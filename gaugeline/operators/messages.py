"""Serialize and deserialize framed topic records."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from gaugeline.functions.avro import Layout, decode_payload, encode_payload
from gaugeline.functions.frames import (
    build_frame,
    frame_error,
    frame_payload,
    frame_schema_id,
)
from gaugeline.functions.lookup import lookup
from gaugeline.functions.values import as_column, utf8_text
from gaugeline.model import GAS_COMPONENTS, field_column
from gaugeline.sources.registry import MessageFormat, SchemaRegistry, SchemaVersion

RECORD_ID = ("topic", "partition_no", "offset_no")

# Message formats for the sensor topics and each kind of output topic.
READING_FORMAT: MessageFormat = {
    "timestamp": ("ts", "long"),
    "label": ("label", "string"),
    "data.*": ("val", "double"),
}
MEAN_FORMAT: MessageFormat = {
    "data.label": ("label", "string"),
    "data.timestamp": ("window_end", "long"),
    "data.data.*": ("mean", "float"),
    "count": ("reading_count", "int"),
}
EVENT_FORMAT: MessageFormat = {
    "title": ("title", "string"),
    "timestamp": ("epoch_day", "long"),
    "is_alert": ("is_alert", "boolean"),
}
ENRICHED_FORMAT: MessageFormat = {
    "label": ("label", "string"),
    "timestamp": ("ts", "long"),
    "data.*": ("val", "float"),
    "predictedState": ("predicted_state", "string"),
}
PERFORMANCE_FORMAT: MessageFormat = {
    "label": ("label", "string"),
    "timestamp": ("ts", "long"),
    "efficiency": ("efficiency", "double"),
}
GAS_SAMPLE_FORMAT: MessageFormat = {
    "timestamp": ("ts", "long"),
    "label": ("label", "string"),
    **{f"data.{component}": (component, "double") for component in GAS_COMPONENTS},
}


def get_named_fields(schemas: Iterable[SchemaVersion]) -> list[str]:
    """Return the numeric field names under ``data`` for schemas that have several. A single field needs no name."""
    paths_per_schema = [
        [
            path
            for path, data_type, _ in schema.scalars()
            if path.startswith("data.") and data_type != "string"
        ]
        for schema in schemas
    ]
    return sorted(
        {
            path.removeprefix("data.")
            for paths in paths_per_schema
            if len(paths) > 1
            for path in paths
        }
    )


def with_fields(message: MessageFormat, fields: Sequence[str]) -> MessageFormat:
    """Extend the message format by expanding its wildcard into a separate column for each of ``fields``."""
    field_mappings = {
        path.replace("*", field): (field_column(column, field), data_type)
        for path, (column, data_type) in message.items()
        for field in fields
        if "*" in path
    }
    return {**field_mappings, **message}


def decode(
    records: DataFrame,
    schemas: Mapping[str, SchemaVersion],
    message: MessageFormat = READING_FORMAT,
) -> DataFrame:
    """Decode records with the schema given for each topic, adding the message columns and ``reason``.

    The schema ID in the header is ignored. ``reason`` says why decoding failed and is null on
    success; a malformed record never fails the job.
    """
    layout_index, layouts = _resolve_layouts("topic", schemas, message)
    error_reason = coalesce(
        frame_error("record_value"), when(layout_index.isNull(), "no_schema")
    )
    decoded = _with_payload(
        records, when(error_reason.isNull(), layout_index), layouts, message
    )
    return decoded.withColumn(
        "reason", coalesce(error_reason, when(~col("complete"), "bad_payload"))
    ).drop("complete")


def encode(
    df: DataFrame,
    schemas: Mapping[str, SchemaVersion],
    message: MessageFormat,
    key: Column | str,
    *keep: str,
) -> DataFrame:
    """Encode each row with the schema of its ``topic`` as a framed record that is ready to publish."""
    layout_index, layouts = _resolve_layouts("topic", schemas, message)
    values = struct(
        *(
            col(column).cast(data_type).alias(column)
            for column, data_type in message.values()
        )
    )
    schema_id = lookup(
        "topic", {topic: schema.schema_no for topic, schema in schemas.items()}, "long"
    )
    return df.select(
        "topic",
        as_column(key).cast("string").cast("binary").alias("record_key"),
        build_frame(schema_id, encode_payload(values, layout_index, layouts)).alias(
            "record_value"
        ),
        *keep,
    )


def decode_valid_records(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Decode readings with each topic's latest schema, dropping records that fail to decode."""
    return (
        decode(records, registry.newest())
        .filter(col("reason").isNull())
        .select(
            *RECORD_ID,
            frame_schema_id("record_value").alias("schema_no"),
            utf8_text("record_key").alias("record_key"),
            "label",
            "ts",
            "val",
        )
    )


def select_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`decode`, with their original bytes and rejection reason."""
    return decoded.filter(col("reason").isNotNull()).select(
        *RECORD_ID, "broker_time", "record_key", "record_value", "reason"
    )


def decode_with_writer_schema(
    records: DataFrame, registry: SchemaRegistry, *keep: str
) -> DataFrame:
    """Decode each record with the writer schema identified in its header and report the status in ``outcome``."""
    is_valid_frame = frame_error("record_value").isNull()
    versioned_records = records.withColumn(
        "schema_no", when(is_valid_frame, frame_schema_id("record_value"))
    )
    versioned_records = versioned_records.withColumn(
        "version_no", registered_schema_version(registry)
    )
    layout_index, layouts = _resolve_layouts(
        "schema_no", registry.by_number, READING_FORMAT
    )
    outcome = (
        when(col("schema_no").isNull(), "bad_frame")
        .when(col("complete").isNull(), "unknown_schema")
        .when(col("complete"), "ok")
        .otherwise("bad_payload")
    )
    decoded = _with_payload(
        versioned_records,
        when(col("version_no").isNotNull(), layout_index),
        layouts,
        READING_FORMAT,
    )
    return decoded.select(
        *RECORD_ID, outcome.alias("outcome"), "version_no", "label", "ts", "val", *keep
    )


def registered_schema_version(registry: SchemaRegistry) -> Column:
    """Look up the version for a row's ``schema_no``, returning null if it is not registered for the row's ``topic``."""
    versions_by_id = {
        schema_id: {"topic": schema.topic, "version_no": schema.version_no}
        for schema_id, schema in registry.by_number.items()
    }
    registry_entry = lookup(
        "schema_no", versions_by_id, "struct<topic string, version_no int>"
    )
    return when(registry_entry.topic == col("topic"), registry_entry.version_no)


def upgrade_quarantined_records(
    quarantined: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Re-encode quarantined records with the latest schema, skipping any that their writer schema cannot decode.

    Each record keeps its key and carries its original position in ``source_partition`` and ``source_offset``.
    """
    lineage_columns = {"partition_no": "source_partition", "offset_no": "source_offset"}
    valid_records = decode_with_writer_schema(
        quarantined, registry, "record_key"
    ).filter(col("outcome") == "ok")
    return encode(
        valid_records.withColumnsRenamed(lineage_columns),
        registry.newest(),
        READING_FORMAT,
        "record_key",
        *lineage_columns.values(),
    )


def extract_message_timestamps(
    records: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Extract the topic, schema ID and timestamp field from published records of any message format."""
    timestamp_format: MessageFormat = {"*timestamp": ("stamp", "long")}
    layout_index, layouts = _resolve_layouts(
        "schema_no", registry.by_number, timestamp_format
    )
    records_with_schema_id = records.withColumn(
        "schema_no", frame_schema_id("record_value")
    )
    return _with_payload(
        records_with_schema_id, layout_index, layouts, timestamp_format
    ).select("topic", "schema_no", "stamp")


def encode_readings(readings: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Encode archived readings as gateway records, skipping sensor types without a registered schema."""
    schemas = registry.newest()
    encodable_readings = readings.filter(
        col("sensor_type").isin(list(schemas))
    ).withColumnRenamed("sensor_type", "topic")
    return encode(
        encodable_readings, schemas, READING_FORMAT, "record_key", "reading_id"
    )


def _resolve_layouts(
    key: str, schemas: Mapping, message: MessageFormat
) -> tuple[Column, list[Layout]]:
    """Return each row's layout index and the list of distinct schema layouts. Most topics share one layout.

    The registry may contain schemas from other applications. Unsupported schemas are treated as missing.
    """
    layouts_by_key = {
        schema_key: schema.layout(message)
        for schema_key, schema in schemas.items()
        if schema.is_supported
    }
    layouts = list(dict.fromkeys(layouts_by_key.values()))
    return (
        lookup(
            key,
            {
                schema_key: layouts.index(layout)
                for schema_key, layout in layouts_by_key.items()
            },
            "int",
        ),
        layouts,
    )


def _with_payload(
    records: DataFrame,
    layout_index: Column,
    layouts: list[Layout],
    message: MessageFormat,
) -> DataFrame:
    payload = decode_payload(
        frame_payload("record_value"), layout_index, layouts, dict(message.values())
    )
    columns = [
        (utf8_text if data_type == "string" else col)(f"payload.{column}").alias(column)
        for column, data_type in message.values()
    ]
    return records.withColumn("payload", payload).select(
        *records.columns, "payload.complete", *columns
    )
