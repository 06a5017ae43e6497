"""DuckDB SQL equivalents of the queries in :mod:`gaugeline.plans.means`."""

from gaugeline.plans.common_sql import (
    LABELLED_READINGS,
    FINITE_READINGS,
    READINGS_RUN,
    floor_to,
    explode_windows,
)

_MEAN_AND_COUNT = "avg(val)::FLOAT AS mean, count(*)::INT AS reading_count"

_POINTS = f"""
points AS (
    SELECT *, lead(ts) OVER series AS next_ts, lead(val) OVER series AS next_val
    FROM (SELECT sensor_type, label, ts, arg_max(val, reading_id) AS val FROM {FINITE_READINGS} GROUP BY ALL)
    WINDOW series AS (PARTITION BY sensor_type, label ORDER BY ts)
)"""

ROLLING_MEANS = f"SELECT sensor_type, label, window_end, {_MEAN_AND_COUNT} FROM {explode_windows(LABELLED_READINGS)} GROUP BY ALL"

CONFIGURED_MEANS = f"""
WITH placed AS (
    SELECT *, {floor_to("ts", 60)} - unnest(range(0, window_seconds, 60)) + window_seconds AS window_end
    FROM sensor_readings JOIN mean_settings USING (sensor_type) WHERE enabled AND list_contains(label_list, label)
)
SELECT sensor_type, label, window_end, label || topic_postfix AS out_topic, {_MEAN_AND_COUNT}
FROM placed WHERE ts < window_end GROUP BY ALL
"""

GAS_MEANS = f"""
WITH samples AS (
    SELECT 'inlet' AS side, label, ts, gas FROM reactor_inlet
    UNION ALL SELECT 'outlet', label, ts, gas FROM reactor_outlet
)
SELECT side, label, window_end, avg(gas.h2)::FLOAT AS h2, avg(gas.n2)::FLOAT AS n2, avg(gas.nh3)::FLOAT AS nh3,
       avg(gas.inert)::FLOAT AS inert, count(*)::INT AS sample_count
FROM {explode_windows("samples")} WHERE label IS NOT NULL GROUP BY ALL
"""

MEANS_WITH_GLOBAL_WATERMARK = f"""
WITH delivered AS (
    SELECT *, max(ts) OVER () - 60 AS watermark, max(ts) FILTER (run_no = 1) OVER () - 60 AS first_watermark
    FROM (SELECT *, {READINGS_RUN} AS run_no FROM {LABELLED_READINGS})
)
SELECT sensor_type, label, window_end, {_MEAN_AND_COUNT} FROM {explode_windows("delivered")}
WHERE window_end <= watermark AND (run_no = 1 OR first_watermark IS NULL OR window_end > first_watermark) GROUP BY ALL
"""

DEDUPLICATED_MEANS = f"""
WITH sent_once AS (SELECT DISTINCT sensor_type, record_key, label, ts, val FROM {LABELLED_READINGS})
SELECT sensor_type, label, window_end, {_MEAN_AND_COUNT} FROM {explode_windows("sent_once")}
WHERE window_end <= (SELECT max(ts) - 60 FROM sent_once) GROUP BY ALL
"""

MERGED_MEANS = f"""
WITH dated AS (SELECT *, floor(epoch(received_at) / 86400)::BIGINT AS load_day FROM {LABELLED_READINGS})
SELECT sensor_type, label, window_end, {_MEAN_AND_COUNT}, count(DISTINCT load_day)::INT AS load_count,
       max(load_day) AS last_load_day
FROM {explode_windows("dated")} GROUP BY ALL
"""

ROLLUPS = f"""
SELECT grain_seconds, sensor_type, label, {floor_to("ts", "grain_seconds")} AS bucket_start, count(*) AS reading_count,
       avg(val) AS mean, min(val) AS min_val, max(val) AS max_val, stddev_pop(val) AS deviation
FROM (SELECT *, unnest([60, 3600, 86400]) AS grain_seconds FROM {FINITE_READINGS}) GROUP BY ALL
"""

TIME_WEIGHTED_MEANS = f"""
WITH {_POINTS}, held AS (SELECT *, unnest(range(ts, least(next_ts, ts + 120))) AS moment FROM points)
SELECT sensor_type, label, {floor_to("moment", 3600)} AS hour_start, count(*) AS covered_seconds, avg(val) AS mean
FROM held GROUP BY ALL
"""

MINUTE_GRID = f"""
WITH {_POINTS}, moments AS (
    SELECT *, unnest(range(ts, if(next_ts - ts <= 300, next_ts, ts + 1))) AS grid_ts FROM points
)
SELECT sensor_type, label, grid_ts,
       if(grid_ts = ts, val, val + (next_val - val) * (grid_ts - ts) / (next_ts - ts)) AS val,
       if(grid_ts = ts, 0, next_ts - ts) AS gap_seconds
FROM moments WHERE grid_ts % 60 = 0
"""
