"""Compare every query expressible in SQL with its reference SQL on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeline.plans import (
    alarms,
    alarms_sql,
    health,
    health_sql,
    jobs,
    jobs_sql,
    joins,
    joins_sql,
    means,
    means_sql,
    models,
    models_sql,
    topics,
    topics_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    jobs.mean_job: jobs_sql.PUBLISHED_MEANS,
    jobs.mean_job_restart: jobs_sql.MEANS_ACROSS_RESTART,
    jobs.event_job: jobs_sql.PUBLISHED_EVENTS,
    jobs.event_job_restart: jobs_sql.EVENTS_ACROSS_RESTART,
    jobs.equipment_state_job_restart: jobs_sql.ENRICHED_ACROSS_RESTART,
    jobs.reaction_performance_job: joins_sql.SAMPLE_PAIRS,
    jobs.run_enabled_jobs: jobs_sql.OUTPUT_TOPIC_SUMMARY,
    jobs.job_record_accounting: jobs_sql.RECORD_OUTCOMES,
    topics.decode_sensor_topics: topics_sql.DECODED_READINGS,
    topics.quarantine_bad_records: topics_sql.QUARANTINED_RECORDS,
    topics.decode_by_writer_schema: topics_sql.RECORDS_AS_WRITTEN,
    topics.recover_outdated_records: topics_sql.RECOVERED_RECORDS,
    topics.stream_archive_topics: topics_sql.ARCHIVED_READINGS,
    topics.stream_start_at_latest: topics_sql.DELIVERIES_AFTER_START,
    topics.lost_offset_ranges: topics_sql.MISSING_OFFSETS,
    topics.schema_usage_audit: topics_sql.SCHEMA_USAGE,
    means.rolling_mean: means_sql.ROLLING_MEANS,
    means.configured_window_mean: means_sql.CONFIGURED_MEANS,
    means.gas_composition_mean: means_sql.GAS_MEANS,
    means.stream_mean_shared_watermark: means_sql.MEANS_WITH_GLOBAL_WATERMARK,
    means.stream_mean_without_resends: means_sql.DEDUPLICATED_MEANS,
    means.mean_upsert_late_readings: means_sql.MERGED_MEANS,
    means.reading_rollups: means_sql.ROLLUPS,
    means.time_weighted_mean: means_sql.TIME_WEIGHTED_MEANS,
    means.resample_minute_grid: means_sql.MINUTE_GRID,
    alarms.threshold_events: alarms_sql.THRESHOLD_EVENTS,
    alarms.threshold_events_as_coded: alarms_sql.LEGACY_EVENTS,
    alarms.threshold_events_with_defaults: alarms_sql.EVENTS_WITH_DEFAULTS,
    alarms.threshold_exceedances: alarms_sql.EXCEEDANCES,
    alarms.level_counts: alarms_sql.DAILY_LEVELS,
    alarms.stream_events_drop_late: alarms_sql.ON_TIME_EVENTS,
    alarms.stream_events_idle_expiry: alarms_sql.EVENTS_WITH_IDLE_EXPIRY,
    alarms.stream_events_clock_timeout: alarms_sql.EVENTS_PER_DELIVERY,
    alarms.stream_mean_alarms: alarms_sql.MEAN_LEVEL_CHANGES,
    alarms.alarm_episodes: alarms_sql.EPISODES,
    alarms.concurrent_alarms: alarms_sql.OVERLAPPING_EPISODES,
    alarms.alarm_reliability: alarms_sql.RELIABILITY,
    alarms.cooldown_sweep: alarms_sql.EVENTS_PER_COOLDOWN,
    alarms.threshold_sweep: alarms_sql.EVENTS_PER_SCALE,
    alarms.top_alarming_labels: alarms_sql.NOISIEST_LABELS,
    alarms.event_context_means: alarms_sql.EVENTS_WITH_CONTEXT,
    joins.sensor_key_join: joins_sql.JOINED_SENSORS,
    joins.sensor_key_join_bounded: joins_sql.JOINED_WITHIN_THREE_MINUTES,
    joins.stream_key_join_bounded: joins_sql.JOINED_WITHIN_THREE_MINUTES,
    joins.stream_key_join_partial: joins_sql.NEAREST_READINGS_JOIN,
    joins.join_key_audit: joins_sql.JOIN_KEY_AUDIT,
    joins.asof_sensor_snapshot: joins_sql.LATEST_READINGS_JOIN,
    joins.sensor_correlations: joins_sql.CORRELATIONS,
    joins.reaction_pairs: joins_sql.SAMPLE_PAIRS,
    joins.reaction_hourly_efficiency: joins_sql.HOURLY_EFFICIENCY,
    joins.reaction_unmatched_samples: joins_sql.UNMATCHED_SAMPLES,
    joins.reaction_conditions_fit: joins_sql.EFFICIENCY_REGRESSION,
    health.validate_readings: health_sql.REJECTED_READINGS,
    health.stream_latest_readings: health_sql.LATEST_READINGS,
    health.stream_reporting_sessions: health_sql.REPORTING_SESSIONS,
    health.stream_silent_sensors: health_sql.SILENCES,
    health.stuck_sensors: health_sql.FROZEN_RUNS,
    health.trailing_mean_outliers: health_sql.TRAILING_OUTLIERS,
    health.robust_baselines: health_sql.CLIPPED_BASELINES,
    health.lateness_sweep: health_sql.LATE_COUNTS,
    health.unconfigured_labels: health_sql.UNLISTED_LABELS,
    models.model_input_drift: models_sql.DAILY_DRIFT,
}


@pytest.fixture(scope="module")
def plants(spark, splitting_spark, sample_dir, odd_dir):
    return {"sample": (spark, sample_dir), "odd": (splitting_spark, odd_dir)}


@pytest.fixture(scope="module")
def results(request, plants):
    """Run the selected test cases concurrently, since a single small query leaves most cores idle."""

    def run_query(query, plant):
        return query(*plants[plant]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["plant"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plant", ["sample", "odd"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, plants, query, plant):
    _, data_dir = plants[plant]
    result = results[query, plant].result()
    assert result.num_rows > 0
    assert_matches_sql(result, REFERENCE_SQL[query], data_dir)
