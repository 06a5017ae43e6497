"""DuckDB SQL equivalents of the queries in :mod:`gaugeline.plans.alarms`."""

from gaugeline.plans.common_sql import (
    LABELLED_READINGS,
    FINITE_READINGS,
    READINGS_RUN,
    SEVERITY,
    TITLE,
    events,
    floor_to,
    explode_windows,
)

_ORDER_BY = "ts, reading_id"
_EVENT_COLUMNS = "reading_id, sensor_type, label, ts, val, severity"
_THRESHOLD = (
    "if(severity = 'critical', critical_threshold, warning_threshold) AS threshold"
)
_ARCHIVE_EVENTS = events("sensor_readings", _ORDER_BY)

_LEGACY_SETTINGS = (
    "(SELECT * REPLACE (cooldown_ms * 1000 AS cooldown_ms) FROM event_settings)"
)
_FILLED_SETTINGS = """(
    SELECT * REPLACE (coalesce(warning_threshold, threshold) AS warning_threshold,
                      coalesce(critical_threshold, 1.5 * threshold) AS critical_threshold,
                      coalesce(cooldown_ms, 300000) AS cooldown_ms)
    FROM event_settings)"""
_SWEPT_COOLDOWNS = """(
    SELECT * REPLACE (nullif(cooldown_seconds, 0) * 1000 AS cooldown_ms)
    FROM (SELECT *, unnest([0, 60, 300, 600, 1800, 3600]) AS cooldown_seconds FROM event_settings))"""
_SCALED_SETTINGS = """(
    SELECT * REPLACE (round(warning_threshold * scale_percent / 100, 6) AS warning_threshold,
                      round(critical_threshold * scale_percent / 100, 6) AS critical_threshold)
    FROM (SELECT *, unnest([90, 95, 100, 105, 110]) AS scale_percent FROM event_settings))"""

_EPISODES = f"""
judged AS (
    SELECT *, {SEVERITY} AS severity, row_number() OVER in_order AS place, lead(ts) OVER in_order AS next_ts
    FROM {LABELLED_READINGS} JOIN event_settings USING (sensor_type) WHERE enabled AND val IS NOT NULL
    WINDOW in_order AS (PARTITION BY sensor_type, label ORDER BY {_ORDER_BY})
), stretches AS (
    SELECT *, count(*) FILTER (severity = 'normal') OVER (PARTITION BY sensor_type, label ORDER BY place) AS stretch
    FROM judged
), episodes AS MATERIALIZED (
    SELECT arg_min(reading_id, place) AS first_reading_id, sensor_type, label, min(ts) AS start_ts, max(ts) AS end_ts,
           count(*) AS reading_count, max(val) AS peak, min(ts) FILTER (severity = 'critical') AS first_critical_ts,
           arg_max_null(next_ts, place) AS cleared_ts, stretch
    FROM stretches WHERE severity <> 'normal' GROUP BY sensor_type, label, stretch
)"""

THRESHOLD_EVENTS = f"""
WITH RECURSIVE {_ARCHIVE_EVENTS}
SELECT {_EVENT_COLUMNS}, {_THRESHOLD}, severity = 'critical' AS is_alert FROM events
"""

LEGACY_EVENTS = f"""
WITH RECURSIVE {events("sensor_readings", _ORDER_BY, _LEGACY_SETTINGS)}
SELECT reading_id, {TITLE} AS title, ts // 86400000 AS day_field, severity = 'critical' AS is_alert FROM events
"""

EVENTS_WITH_DEFAULTS = f"""
WITH RECURSIVE {events("sensor_readings", _ORDER_BY, _FILLED_SETTINGS)}
SELECT {_EVENT_COLUMNS}, {_THRESHOLD}, cooldown_ms FROM events
"""

EXCEEDANCES = """
SELECT reading_id, sensor_type, label, ts, val, threshold, val - threshold AS excess
FROM sensor_readings JOIN event_settings USING (sensor_type) WHERE enabled AND val > threshold AND NOT isnan(val)
"""

DAILY_LEVELS = f"""
WITH judged AS (
    SELECT *, CASE WHEN val IS NOT NULL THEN {SEVERITY} END AS severity
    FROM {LABELLED_READINGS} JOIN event_settings USING (sensor_type) WHERE enabled
)
SELECT sensor_type, label, ts // 86400 AS epoch_day, count(*) FILTER (severity = 'normal') AS normal_count,
       count(*) FILTER (severity = 'warning') AS warning_count,
       count(*) FILTER (severity = 'critical') AS critical_count, count(*) FILTER (severity IS NULL) AS null_count
FROM judged GROUP BY ALL
"""

ON_TIME_EVENTS = f"""
WITH RECURSIVE punctual AS (
    SELECT * FROM (SELECT *, {READINGS_RUN} AS run_no FROM sensor_readings WHERE val IS NOT NULL)
    QUALIFY run_no = 1 OR coalesce(ts > max(ts) FILTER (run_no = 1) OVER (PARTITION BY sensor_type) - 60, true)
), {events("punctual", f"run_no, {_ORDER_BY}")}
SELECT {_EVENT_COLUMNS} FROM events
"""

EVENTS_WITH_IDLE_EXPIRY = f"""
WITH RECURSIVE {events("sensor_readings", _ORDER_BY, idle_seconds=180)}
SELECT {_EVENT_COLUMNS} FROM events
"""

EVENTS_PER_DELIVERY = f"""
WITH RECURSIVE {events(f"(SELECT *, {READINGS_RUN} AS run_no FROM sensor_readings)", _ORDER_BY, keys="run_no,")}
SELECT {_EVENT_COLUMNS} FROM events
"""

MEAN_LEVEL_CHANGES = f"""
WITH used AS (
    SELECT * FROM {FINITE_READINGS} JOIN event_settings USING (sensor_type) WHERE enabled
), closed AS (
    SELECT sensor_type, label, window_end, warning_threshold::FLOAT AS warning_threshold,
           critical_threshold::FLOAT AS critical_threshold, avg(val)::FLOAT AS val
    FROM {explode_windows("used")} WHERE window_end <= (SELECT max(ts) - 60 FROM used) GROUP BY ALL
)
SELECT sensor_type, label, window_end, val AS mean,
       lag(severity, 1, 'normal') OVER (PARTITION BY sensor_type, label ORDER BY window_end) AS previous_severity,
       severity
FROM (SELECT *, {SEVERITY} AS severity FROM closed) QUALIFY previous_severity <> severity
"""

EPISODES = f"WITH {_EPISODES} SELECT * EXCLUDE (stretch) FROM episodes"

OVERLAPPING_EPISODES = f"""
WITH {_EPISODES}
SELECT a.first_reading_id AS episode_a, b.first_reading_id AS episode_b, label, a.sensor_type AS type_a,
       b.sensor_type AS type_b, greatest(a.start_ts, b.start_ts) AS overlap_start,
       least(a.end_ts, b.end_ts) AS overlap_end, b.start_ts - a.start_ts AS lead_seconds
FROM episodes a JOIN episodes b USING (label)
WHERE a.sensor_type < b.sensor_type AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
"""

RELIABILITY = f"""
WITH {_EPISODES}, series AS (
    SELECT sensor_type, label, arg_max(severity, place) <> 'normal' AS in_alarm FROM judged GROUP BY ALL
), spaced AS (
    SELECT *, lead(start_ts) OVER (PARTITION BY sensor_type, label ORDER BY stretch) AS next_start FROM episodes
)
SELECT sensor_type, label, count(start_ts) AS episode_count, avg(cleared_ts - start_ts) AS mean_seconds_to_clear,
       avg(next_start - cleared_ts) AS mean_seconds_between, in_alarm
FROM series LEFT JOIN spaced USING (sensor_type, label) GROUP BY ALL
"""

EVENTS_PER_COOLDOWN = f"""
WITH RECURSIVE {events("sensor_readings", _ORDER_BY, _SWEPT_COOLDOWNS, "cooldown_seconds,")}
SELECT a.cooldown_seconds, a.sensor_type, a.severity, count(e.ts) AS event_count,
       count(*) - count(e.ts) AS suppressed_count
FROM alarms a LEFT JOIN events e USING (chain, place) GROUP BY ALL
"""

EVENTS_PER_SCALE = f"""
WITH RECURSIVE {events("sensor_readings", _ORDER_BY, _SCALED_SETTINGS, "scale_percent,")}
SELECT scale_percent, sensor_type, count(*) FILTER (severity = 'warning') AS warning_events,
       count(*) FILTER (severity = 'critical') AS critical_events, count(DISTINCT label) AS alarmed_labels
FROM {_SCALED_SETTINGS} s LEFT JOIN events USING (scale_percent, sensor_type) WHERE s.enabled GROUP BY ALL
"""

NOISIEST_LABELS = f"""
WITH RECURSIVE {_ARCHIVE_EVENTS}, bursts AS (
    SELECT ts // 86400 AS epoch_day, label, severity, count(*) OVER ten_minutes AS burst
    FROM events WHERE label IS NOT NULL
    WINDOW ten_minutes AS (PARTITION BY ts // 86400, label ORDER BY ts RANGE BETWEEN CURRENT ROW AND 599 FOLLOWING)
), totals AS (
    SELECT epoch_day, label, count(*) AS event_count, count(*) FILTER (severity = 'critical') AS critical_count,
           max(burst) AS worst_burst
    FROM bursts GROUP BY ALL
)
SELECT epoch_day,
       (row_number() OVER (PARTITION BY epoch_day ORDER BY event_count DESC, critical_count DESC, label))::INT AS place,
       label, event_count, critical_count, worst_burst
FROM totals QUALIFY place <= 10
"""

EVENTS_WITH_CONTEXT = f"""
WITH RECURSIVE {_ARCHIVE_EVENTS}, distinct_events AS (
    SELECT DISTINCT reading_id, sensor_type, label, ts, severity, {floor_to("ts", 60)} AS window_end FROM events
)
SELECT e.*, (avg(val) FILTER (r.sensor_type = 'pressure'))::FLOAT AS pressure_mean,
       (avg(val) FILTER (r.sensor_type = 'temperature'))::FLOAT AS temperature_mean,
       (avg(val) FILTER (r.sensor_type = 'humidity'))::FLOAT AS humidity_mean,
       (avg(val) FILTER (r.sensor_type = 'vibration'))::FLOAT AS vibration_mean
FROM distinct_events e LEFT JOIN {explode_windows("sensor_readings")} r ON r.label = e.label AND r.window_end = e.window_end
GROUP BY ALL
"""
