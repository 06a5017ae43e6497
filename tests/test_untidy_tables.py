"""Tests for queries on a copy of the sample tables with extra nulls, duplicate rows and duplicate keys."""

import os

import pytest

from gaugeline.plans import alarms, health, jobs, joins, means, topics
from tests.support import assert_matches_sql
from tests.test_query_results import REFERENCE_SQL


@pytest.mark.parametrize(
    "query",
    [
        jobs.mean_job,
        topics.decode_sensor_topics,
        means.reading_rollups,
        alarms.threshold_events,
        joins.sensor_key_join,
        joins.reaction_pairs,
        health.validate_readings,
    ],
)
def test_query_matches_reference_sql(spark, query):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/odd"
    if not os.path.isdir(data_dir):
        pytest.skip("the test data has no untidy copy")
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
