"""Test rollups on an archive too large for the session's configured shuffle partition count."""

import pytest
from pyspark.sql.functions import input_file_name

from gaugeline.plans.means import reading_rollups
from gaugeline.plans.means_sql import ROLLUPS
from gaugeline.sizing import scoped_parallelism
from gaugeline.sources.tables import table_path
from tests.support import assert_matches_sql, make_fleet_readings, to_tuples


@pytest.mark.parametrize("n_machines", [100, 300])
def test_rollup_rows_per_task_stay_bounded_as_archive_grows(
    outgrown_spark, tmp_path, n_machines
):
    make_fleet_readings(outgrown_spark, n_machines).write.parquet(
        table_path(str(tmp_path), "sensor_readings")
    )
    rollups = reading_rollups(outgrown_spark, str(tmp_path))
    assert (
        max(count for _, count in to_tuples(rollups.groupBy(input_file_name()).count()))
        <= 1000
    )
    assert_matches_sql(rollups, ROLLUPS, str(tmp_path))


def test_scoped_parallelism_restores_session_config_after_failure(outgrown_spark):
    readings = make_fleet_readings(outgrown_spark, 100)
    original_conf = outgrown_spark.conf.getAll
    with pytest.raises(OSError), scoped_parallelism(readings):
        assert outgrown_spark.conf.get("spark.sql.shuffle.partitions") == "4"
        raise OSError
    assert outgrown_spark.conf.getAll == original_conf
