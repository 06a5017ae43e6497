"""Test that batches are written to tables and topics exactly once, despite failures and retries."""

import time
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeline.model import ConfigError
from gaugeline.sources.folders import SHARED_FOLDER_SETTING, shared_folder
from gaugeline.sources.stored import AppendTable, MergeTable, SnapshotTable
from gaugeline.sources.tables import create_local_dataframe
from gaugeline.sources.topics import RECORD_SCHEMA, FolderTopics, KafkaTopics
from tests.support import to_tuples


def make_numbers_df(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "n bigint")


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "n bigint")
    with pytest.raises((PySparkException, Py4JJavaError), match="DIVIDE_BY_ZERO"):
        table.append(
            0, spark.range(4, numPartitions=4).selectExpr("6 div (3 - id) AS n")
        )
    assert table.read().isEmpty()
    for batch_id, value in [(0, 1), (0, 9), (1, 2)]:
        table.append(batch_id, make_numbers_df(spark, value))
    assert sorted(to_tuples(table.read())) == [(1,), (2,)]


def test_retains_snapshots_needed_for_retry_and_from_earlier_runs(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "n bigint").replace(
        0, make_numbers_df(spark, 0)
    )
    table = SnapshotTable(spark, str(tmp_path), "n bigint")
    for batch_id in (1, 2, 3, 4):
        table.replace(batch_id, make_numbers_df(spark, batch_id))
    assert table.batches() == [0, 3, 4]
    assert (to_tuples(table.read(before=4)), to_tuples(table.read())) == (
        [(3,)],
        [(4,)],
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "key string, n bigint")

    def merge(batch_id, *changes):
        changes_df = create_local_dataframe(
            spark, changes, "key string, n bigint, part bigint"
        )
        table.merge(
            batch_id,
            changes_df,
            lambda combined_df: combined_df.groupBy("part", "key").agg(
                F.sum("n").alias("n")
            ),
        )

    merge(0, ("a", 1, -1), ("b", 1, 7))
    for _ in range(2):
        merge(2, ("b", 2, 7), ("c", 5, 7))
    merge(3)
    assert sorted(to_tuples(table.read())) == [("a", 1), ("b", 3), ("c", 5)]
    partition_dirs = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("batch=*/part=*")
    )
    assert partition_dirs == ["batch=0/part=-1", "batch=2/part=7"]
    with pytest.raises(ValueError, match="older"):
        merge(1, ("a", 1, -1))


def test_folder_topics_publish_idempotently_and_prevent_path_traversal(spark, tmp_path):
    names = ["events", "../escape", "_hidden", "", "Löffel, '2/3'", "é" * 200]
    topics = FolderTopics(str(tmp_path / "topics"))
    schema = "topic string, record_key binary, record_value binary"
    for batch_id in (0, 0, 1):
        topics.publish(
            create_local_dataframe(
                spark, [(name, None, b"v") for name in names], schema
            ),
            "job",
            batch_id,
        )
    records = to_tuples(topics.read(spark).select("topic", "partition_no", "offset_no"))
    assert (
        sorted(topic for topic, _, _ in set(records)) == sorted(2 * names)
        and len(records) == 12
    )
    assert [path.name for path in tmp_path.iterdir()] == ["topics"]
    *readable_dirs, long_topic_dir = sorted(
        (path.name for path in (tmp_path / "topics").iterdir()), key=len
    )
    assert set(readable_dirs) == {
        "events",
        "topic-..%2Fescape",
        "topic-_hidden",
        "topic-",
        "Löffel, %272%2F3%27",
    }
    assert len(long_topic_dir) == 46


def test_kafka_options():
    kafka = KafkaTopics(
        "broker.example.org:9092",
        names={"pressure": "plant-p"},
        options={"minPartitions": "64"},
    )
    assert kafka.read_options(["pressure", "noise"], allow_loss=True) == {
        "kafka.bootstrap.servers": "broker.example.org:9092",
        "subscribe": "plant-p,noise",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }


def test_kafka_column_and_topic_names_round_trip(spark):
    kafka = KafkaTopics("broker.example.org:9092", names={"pressure": "plant-p"})
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    rows = [
        (b"k", b"v", topic, 1, 2, datetime.now(UTC)) for topic in ("plant-p", "noise")
    ]
    records = kafka.from_broker(create_local_dataframe(spark, rows, schema))
    assert records.dtypes == create_local_dataframe(spark, [], RECORD_SCHEMA).dtypes
    assert to_tuples(records.select("topic")) == [("pressure",), ("noise",)]
    assert to_tuples(kafka.to_broker(records).select("key", "value", "topic")) == [
        row[:3] for row in rows
    ]


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_spark)
    mock_spark.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared/"
    assert shared_folder(mock_spark) == "hdfs:///shared"


def test_folder_topics_write_records_without_buffering_entire_partition(
    spark, tmp_path
):
    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("*.parquet"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its records back")
            time.sleep(0.1)

    records = spark.range(100_000, numPartitions=1).selectExpr(
        "'topic' || id % 3 AS topic",
        "binary(string(id)) AS record_key",
        "binary('v') AS record_value",
    )
    topics = FolderTopics(str(tmp_path))
    topics.publish(
        records.mapInArrow(yield_then_wait_for_files, records.schema), "job", 0
    )
    offset_and_topic_match = (
        "string(offset_no) = string(record_key) AND topic = 'topic' || offset_no % 3"
    )
    assert to_tuples(
        topics.read(spark).groupBy(expr(offset_and_topic_match)).count()
    ) == [(True, 100_000)]
