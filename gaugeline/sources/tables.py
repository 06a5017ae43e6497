"""Batch and streaming I/O for the plant's Parquet tables. Explicit schemas avoid inference from file footers."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.functions.values import named
from gaugeline.model import ConfigError
from gaugeline.sources.folders import new_run_folder

_GAS_SAMPLE = "label string, ts bigint, gas struct<h2: double, n2: double, nh3: double, inert: double>, received_at timestamp"

SCHEMAS = {
    "sensor_readings": (
        "reading_id bigint, sensor_type string, record_key string, label string, ts bigint, val double, "
        "received_at timestamp"
    ),
    "topic_records": (
        "topic string, partition_no bigint, offset_no bigint, broker_time timestamp, record_key binary, "
        "record_value binary"
    ),
    "reactor_inlet": f"inlet_id bigint, {_GAS_SAMPLE}",
    "reactor_outlet": f"outlet_id bigint, {_GAS_SAMPLE}",
    "inspections": (
        "inspection_id bigint, equipment_type string, event_timestamp timestamp, pressure float, "
        "temperature float, humidity float, vibration float, found_status string"
    ),
    "schema_versions": "schema_no bigint, subject string, version_no int, schema_text string",
    "mean_settings": (
        "sensor_type string, enabled boolean, window_seconds int, topic_postfix string, "
        "label_list array<string>, debug_enabled boolean"
    ),
    "event_settings": (
        "sensor_type string, enabled boolean, threshold double, warning_threshold double, "
        "critical_threshold double, cooldown_ms bigint, debug_enabled boolean"
    ),
}

MAX_CONFIG_ROWS = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Use a glob, which can match a single file or nothing yet. A plain path must be an existing folder.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table. Rows present at startup arrive in a single micro-batch, so none of them are late."""
    return stream_files(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def read_config_rows(spark: SparkSession, data_dir: str, table_name: str) -> list[Row]:
    """Collect a config table, sorted by its first column. Raise ``ConfigError`` if it exceeds ``MAX_CONFIG_ROWS``."""
    config_df = read_table(spark, data_dir, table_name)
    rows = config_df.orderBy(config_df.columns[0]).take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ConfigError(f"{table_name} has more than {MAX_CONFIG_ROWS} rows")
    return rows


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new table and read it back, which truncates its lineage."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def materialize(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` with :func:`write_table` in a new folder under the session's shared folder."""
    return write_table(df, new_run_folder(df.sparkSession, name), *partition_by)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark knows its size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
