"""Tests that results stay correct when tasks fail partway through and are retried."""

from pyspark import TaskContext

from gaugeline.operators.cycles import join_cycles, cast_values_to_float
from gaugeline.operators.episodes import find_alarm_episodes
from gaugeline.plans.alarms_sql import EPISODES
from gaugeline.plans.joins_sql import JOINED_SENSORS
from gaugeline.sources.settings import read_event_settings
from gaugeline.sources.tables import materialize, read_table
from gaugeline.sources.topics import FolderTopics
from tests.support import assert_matches_sql, assert_same_rows


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_split_series_is_correct_after_task_retry(splitting_spark, odd_dir):
    readings_df = fail_first_task_attempt(
        read_table(splitting_spark, odd_dir, "sensor_readings")
    )
    episodes_df = find_alarm_episodes(
        readings_df, read_event_settings(splitting_spark, odd_dir)
    )
    assert_matches_sql(
        materialize(fail_first_task_attempt(episodes_df), "retried"), EPISODES, odd_dir
    )


def test_salted_join_is_correct_after_task_retry(splitting_spark, odd_dir):
    cycles_df = join_cycles(
        fail_first_task_attempt(read_table(splitting_spark, odd_dir, "sensor_readings"))
    )
    assert_matches_sql(
        cast_values_to_float(cycles_df).withColumnRenamed("label", "equipment_type"),
        JOINED_SENSORS,
        odd_dir,
    )


def test_records_are_published_exactly_once_after_task_retry(spark, odd_dir, tmp_path):
    records_df = read_table(spark, odd_dir, "topic_records").select(
        "topic", "record_key", "record_value"
    )
    topics = FolderTopics(str(tmp_path))
    topics.publish(fail_first_task_attempt(records_df), "job", 0)
    assert_same_rows(topics.read(spark).select(*records_df.columns), records_df)
