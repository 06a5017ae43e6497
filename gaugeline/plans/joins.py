"""Queries that join readings across sensors, or reactor inlet samples with outlet samples."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.clock import HOUR
from gaugeline.operators import cycles, reaction, statistics
from gaugeline.plans.rehearsal import StreamingJobHarness
from gaugeline.sources.tables import materialize, read_table
from gaugeline.streaming.joins import PartialJoin, cycle_log, start_bounded_join


def sensor_key_join(
    spark: SparkSession, data_dir: str, within: int | None = None
) -> DataFrame:
    """Join the four main sensors on the record key to build the equipment state model's input table."""
    joined_df = cycles.cast_values_to_float(
        cycles.join_cycles(read_table(spark, data_dir, "sensor_readings"), within)
    )
    return materialize(
        joined_df.withColumnRenamed("label", "equipment_type"), "joined-sensors"
    )


def sensor_key_join_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the key join with the streaming job's three-minute bound, so that stale keys do not match."""
    return sensor_key_join(spark, data_dir, cycles.CYCLE_SECONDS)


def stream_key_join_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming key join with a three-minute time constraint to keep its state bounded."""
    harness = StreamingJobHarness(spark, data_dir, "bounded-join", "sensor_readings")
    log = cycle_log(spark, harness.output)
    harness.perform(lambda: start_bounded_join(harness.stream(), harness.run, log))
    return log.read().withColumnRenamed("label", "equipment_type")


def stream_key_join_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming key join, emitting a cycle even if some of its sensors never report."""
    harness = StreamingJobHarness(spark, data_dir, "partial-join", "sensor_readings")
    partial_join = PartialJoin(spark, harness.run, harness.output)
    harness.perform(lambda: partial_join.start(harness.stream()))
    partial_join.finish()
    return partial_join.log.read()


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record keys that cause dropped, duplicated or mismatched rows in the four-way join."""
    return cycles.audit_join_keys(read_table(spark, data_dir, "sensor_readings"))


def asof_sensor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the four sensors with an as-of join on machine and time, for when record keys are unreliable."""
    return cycles.join_latest_readings(read_table(spark, data_dir, "sensor_readings"))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each machine's main sensors."""
    return statistics.compute_correlations(
        read_table(spark, data_dir, "sensor_readings")
    )


def reaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the reaction job: pair inlet and outlet samples within the join window and compute their efficiency."""
    return reaction.pair_samples(*_read_gas_samples(spark, data_dir))


def reaction_hourly_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reaction efficiency by reactor and hour."""
    hourly_df = reaction.compute_efficiency_by_period(
        *_read_gas_samples(spark, data_dir), HOUR
    )
    return hourly_df.withColumnRenamed("period_start", "hour_start")


def reaction_unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched gas samples and how much wider the join window would need to be to match them."""
    return reaction.find_unmatched_samples(*_read_gas_samples(spark, data_dir))


def reaction_conditions_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of efficiency on pressure and temperature for each reactor."""
    return reaction.fit_efficiency_regression(
        *_read_gas_samples(spark, data_dir),
        read_table(spark, data_dir, "sensor_readings")
    )


def _read_gas_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reactor_inlet"), read_table(
        spark, data_dir, "reactor_outlet"
    )
