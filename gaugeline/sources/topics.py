"""Topic sources and sinks, backed by Kafka or by folders of Parquet files.

Both backends read records with the schema of the ``topic_records`` table, and both publish records
with the columns ``topic``, ``record_key`` and ``record_value``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sha1,
    shiftright,
    spark_partition_id,
    when,
)

from gaugeline.functions.lookup import lookup
from gaugeline.sizing import overridden
from gaugeline.sources.folders import Folder
from gaugeline.sources.stored import SnapshotTable
from gaugeline.sources.tables import SCHEMAS, stream_files

RECORD_SCHEMA = SCHEMAS["topic_records"]

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_FILE_PATH_HASH = "xxhash64(_metadata.file_path)"
_MAX_FOLDER_BYTES = 230
# With one open writer per topic, a task buffers a row group for each instead of sorting its records by topic.
# Spark falls back to sorting the remaining records only if a task exceeds this number of topics.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_ROW_GROUP_BYTES = 8 << 20


class TopicSource(Protocol):
    """Source of a job's input records."""

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None,
        checkpoint: str,
        allow_loss: bool = False,
    ) -> DataFrame:
        """Stream ``topics``, or all topics if ``None``. With ``allow_loss``, missing offsets do not fail the query."""


class TopicSink(Protocol):
    """Sink for a job's output records."""

    def publish(self, records_df: DataFrame, producer: str, batch_no: int) -> None:
        """Append one numbered batch of a producer's records, routing each by its ``topic`` column."""


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka source and sink with at-least-once delivery. Requires Spark's Kafka connector.

    ``names`` maps logical topic names to broker topic names where they differ. ``options`` are passed
    through to the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    bootstrap_servers: str
    start_at_latest: bool = True
    names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(
        self, topics: Sequence[str] | None, allow_loss: bool
    ) -> dict[str, str]:
        if topics is None:
            subscription = {"subscribePattern": ".*"}
        else:
            subscription = {
                "subscribe": ",".join(self.names.get(topic, topic) for topic in topics)
            }
        return {
            **subscription,
            "startingOffsets": "latest" if self.start_at_latest else "earliest",
            "failOnDataLoss": str(not allow_loss).lower(),
            **self.write_options(),
        }

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def from_broker(self, kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            renamed_topic(
                {
                    broker_name: logical_name
                    for logical_name, broker_name in self.names.items()
                }
            ),
            col("partition").cast("long").alias("partition_no"),
            col("offset").alias("offset_no"),
            col("timestamp").alias("broker_time"),
            col("key").alias("record_key"),
            col("value").alias("record_value"),
        )

    def to_broker(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(
            renamed_topic(self.names),
            col("record_key").alias("key"),
            col("record_value").alias("value"),
        )

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None,
        checkpoint: str,
        allow_loss: bool = False,
    ) -> DataFrame:
        return self.from_broker(
            spark.readStream.load(
                format="kafka", **self.read_options(topics, allow_loss)
            )
        )

    def publish(self, records_df: DataFrame, producer: str, batch_no: int) -> None:
        self.to_broker(records_df).write.save(format="kafka", **self.write_options())


@dataclass(frozen=True)
class FolderTopics:
    """File-based source and sink. ``path`` holds a dump of broker records, or one folder per published topic.

    Each record is published exactly once and can be consumed by downstream jobs.
    """

    path: str
    start_at_latest: bool = False
    max_files_per_batch: int | None = None

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None,
        checkpoint: str,
        allow_loss: bool = False,
    ) -> DataFrame:
        records_df = stream_files(
            spark, self.path, RECORD_SCHEMA, self.max_files_per_batch
        )
        if topics is not None:
            records_df = records_df.filter(col("topic").isin(list(topics)))
        if not self.start_at_latest:
            return records_df
        starting_offsets_df = self._starting_positions(spark, checkpoint)
        # Filter on the file path so pre-existing files are never opened. The stream tracks the full file list anyway.
        if old_file_hashes := ",".join(
            str(row.file)
            for row in starting_offsets_df.select("file").distinct().collect()
        ):
            records_df = records_df.filter(
                f"{_FILE_PATH_HASH} NOT IN ({old_file_hashes})"
            )
        end_offsets_df = starting_offsets_df.groupBy("topic", "partition_no").agg(
            F.max("end_offset").alias("end_offset")
        )
        return (
            records_df.join(end_offsets_df, ["topic", "partition_no"], "left")
            .filter(col("end_offset").isNull() | (col("offset_no") > col("end_offset")))
            .drop("end_offset")
        )

    def publish(self, records_df: DataFrame, producer: str, batch_no: int) -> None:
        folder = Folder(records_df.sparkSession, self.path)
        staging_dir = folder.new_draft()
        row_no = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        output_df = records_df.select(
            "*",
            spark_partition_id().cast("long").alias("partition_no"),
            (row_no + (batch_no << _ROW_BITS)).alias("offset_no"),
            current_timestamp().alias("broker_time"),
            topic_folder(records_df.sparkSession, "topic").alias("folder"),
        )
        with overridden(records_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            output_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                folder / staging_dir, partitionBy="folder"
            )
        for topic_dir in folder.children(staging_dir):
            segment = f"{topic_dir.removeprefix('folder=')}/{producer}-{batch_no}"
            if not folder.has(segment):
                folder.commit(f"{staging_dir}/{topic_dir}", segment)
        folder.discard(staging_dir)

    def read(self, spark: SparkSession, schema: str = RECORD_SCHEMA) -> DataFrame:
        """Read all current records as a batch DataFrame. ``schema`` may include extra published columns."""
        paths = [self.path] if Folder(spark, self.path).has("") else []
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _starting_positions(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the last offset per file and topic partition as of the first run. Restarts reuse the stored offsets."""
        schema = "file bigint, topic string, partition_no bigint, end_offset bigint"
        offsets_table = SnapshotTable(spark, f"{checkpoint}/starting_positions", schema)
        by_file = self.read(spark).groupBy(
            expr(_FILE_PATH_HASH).alias("file"), "topic", "partition_no"
        )
        offsets_table.replace(0, by_file.agg(F.max("offset_no").alias("end_offset")))
        return offsets_table.read()


def publishing_batch_number() -> Column:
    """Extract the number of the batch that published a :class:`FolderTopics` record from its offset."""
    return shiftright("offset_no", _ROW_BITS)


def topic_folder(spark: SparkSession, topic_col: str) -> Column:
    """Build the partition column for one folder per topic. Spark escapes characters that are invalid in paths.

    The value is normally the topic name. Names that readers would skip as hidden get a prefix. A name is
    replaced by its hash only if it is too long or the JVM cannot encode it as a file name.
    """
    name = col(topic_col)
    is_valid = (
        octet_length(name) + 2 * regexp_count(name, lit(r"[\p{Punct}\p{Cntrl}]"))
        <= _MAX_FOLDER_BYTES
    )
    if spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8":
        is_valid &= ~name.rlike(r"\P{ASCII}")
    prefixed_name = concat(lit("topic-"), when(is_valid, name).otherwise(sha1(name)))
    return when(is_valid & name.rlike(r"\A[^._]"), name).otherwise(prefixed_name)


def renamed_topic(topic_mapping: Mapping[str, str]) -> Column:
    """Map the ``topic`` column through ``topic_mapping``, leaving unmapped topics unchanged."""
    return coalesce(lookup("topic", topic_mapping, "string"), "topic").alias("topic")
