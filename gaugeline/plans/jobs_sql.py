"""DuckDB SQL equivalents of the queries in :mod:`gaugeline.plans.jobs`."""

from gaugeline.plans.common_sql import (
    DECODED,
    IS_MAIN_TYPE,
    TITLE,
    cycles,
    events,
    floor_to,
    explode_windows,
)

_AVERAGED = """
averaged AS (
    SELECT readable.*, max(ts) OVER series - 60 AS watermark,
           max(ts) FILTER (run_no = 1) OVER series - 60 AS first_watermark
    FROM readable JOIN mean_settings USING (sensor_type) WHERE enabled AND list_contains(label_list, label)
    WINDOW series AS (PARTITION BY sensor_type, label)
)"""

_FAN_OUT = """
    unnest(['pressure', 'temperature', 'humidity', 'vibration']) || 'Augumented' AS out_topic, label, ts,
    unnest([pressure, temperature, humidity, vibration])::FLOAT AS val"""

PUBLISHED_MEANS = f"""
WITH {DECODED}, {_AVERAGED}
SELECT topic || 'Mean' AS out_topic, label, window_end, window_end::VARCHAR AS record_key,
       avg(val)::FLOAT AS mean, count(*)::INT AS reading_count
FROM {explode_windows("averaged")} WHERE window_end <= watermark GROUP BY topic, label, window_end
"""

MEANS_ACROSS_RESTART = f"""
WITH {DECODED}, {_AVERAGED}
SELECT topic || 'Mean' AS out_topic, label, window_end, if(window_end <= first_watermark, 1, 2) AS run_no,
       avg(val)::FLOAT AS mean, count(*)::INT AS reading_count
FROM {explode_windows("averaged")} w
WHERE window_end <= watermark AND (w.run_no = 1 OR first_watermark IS NULL OR window_end > first_watermark)
GROUP BY topic, label, window_end, first_watermark
"""

PUBLISHED_EVENTS = f"""
WITH RECURSIVE {DECODED}, {events("readable", "ts, partition_no, offset_no")}
SELECT {TITLE} AS title, ts // 86400 AS epoch_day, severity = 'critical' AS is_alert FROM events
"""

EVENTS_ACROSS_RESTART = f"""
WITH RECURSIVE {DECODED}, {events("readable", "run_no, ts, partition_no, offset_no")}
SELECT run_no, {TITLE} AS title, ts // 86400 AS epoch_day, severity = 'critical' AS is_alert FROM events
"""

# The equipment job's output, excluding the predicted state.
ENRICHED_READINGS = f"""
WITH {DECODED}
SELECT {_FAN_OUT} FROM {cycles("readable")}
"""

ENRICHED_ACROSS_RESTART = f"""
WITH {DECODED}, first_watermark AS (
    SELECT CASE WHEN count(*) = 4 THEN min(ts) - 180 END
    FROM (SELECT max(ts) AS ts FROM readable WHERE run_no = 1 AND {IS_MAIN_TYPE} GROUP BY topic)
)
SELECT run_no, {_FAN_OUT}
FROM {cycles("readable", "greatest(p.run_no, t.run_no, h.run_no, v.run_no) AS run_no")}
WHERE run_no = 1 OR coalesce(first_ts > (FROM first_watermark), true)
"""

RECORD_OUTCOMES = f"""
WITH {DECODED}, {_AVERAGED}, join_watermark AS (
    SELECT CASE WHEN count(*) = 4 THEN min(ts) - 180 END
    FROM (SELECT max(ts) AS ts FROM readable WHERE run_no = 1 AND {IS_MAIN_TYPE} GROUP BY topic)
), consumed AS (
    SELECT *, topic AS sensor_type, {floor_to("ts", 60)} AS minute_start
    FROM decoded LEFT JOIN (SELECT DISTINCT topic, label, first_watermark, true AS listed FROM averaged)
    USING (topic, label)
), judged AS (
    SELECT 'mean' AS job_name, run_no, topic, reason,
           CASE WHEN listed IS NULL THEN 'filtered'
                WHEN run_no = 2 AND minute_start + 120 <= first_watermark THEN 'late'
                WHEN run_no = 2 AND minute_start + 60 <= first_watermark THEN 'partly_late' END AS verdict
    FROM consumed JOIN mean_settings USING (sensor_type) WHERE enabled
    UNION ALL
    SELECT 'event', run_no, topic, reason, CASE WHEN val IS NULL THEN 'filtered' END
    FROM consumed JOIN event_settings USING (sensor_type) WHERE enabled
    UNION ALL
    SELECT 'equipment', run_no, topic, reason,
           CASE WHEN record_key IS NULL THEN 'filtered' WHEN run_no = 2 AND ts <= (FROM join_watermark) THEN 'late' END
    FROM consumed WHERE {IS_MAIN_TYPE}
)
SELECT job_name, run_no, topic, if(reason IS NULL, coalesce(verdict, 'accepted'), 'unreadable') AS outcome,
       count(*) AS record_count
FROM judged GROUP BY ALL
"""

OUTPUT_TOPIC_SUMMARY = f"""
WITH published AS (
    SELECT out_topic, window_end AS stamp FROM ({PUBLISHED_MEANS})
    UNION ALL SELECT 'events', epoch_day FROM ({PUBLISHED_EVENTS})
    UNION ALL SELECT out_topic, ts FROM ({ENRICHED_READINGS})
)
SELECT out_topic,
       (SELECT arg_max(schema_no, version_no) FROM schema_versions WHERE subject = out_topic || '-value') AS schema_no,
       count(*) AS record_count, min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM published GROUP BY out_topic
"""
