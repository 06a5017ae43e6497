"""DuckDB SQL equivalents of the queries in :mod:`gaugeline.plans.health`."""

from gaugeline.plans.common_sql import LABELLED_READINGS, FINITE_READINGS, SEVERITY

REJECTED_READINGS = """
WITH checked AS (
    SELECT *, CASE WHEN label IS NULL OR trim(label, ' ') = '' THEN 'no_label'
                   WHEN val IS NULL THEN 'no_value'
                   WHEN NOT isfinite(val) THEN 'not_finite'
                   WHEN record_key IS NULL THEN 'no_key'
                   WHEN ts - floor(epoch(received_at)) NOT BETWEEN -604800 AND 60 THEN 'bad_clock' END AS defect
    FROM (SELECT DISTINCT * FROM sensor_readings)
)
SELECT reading_id, sensor_type, defect AS reason, NULL::BIGINT AS original_id FROM checked WHERE defect IS NOT NULL
UNION ALL
SELECT reading_id, sensor_type, 'resend',
       first(reading_id) OVER (PARTITION BY sensor_type, record_key, label, ts, val
                               ORDER BY received_at, reading_id) AS original_id
FROM checked WHERE defect IS NULL QUALIFY original_id <> reading_id
"""

LATEST_READINGS = f"""
SELECT sensor_type, label, reading_id, ts, val, CASE WHEN enabled THEN {SEVERITY} END AS severity
FROM {FINITE_READINGS} LEFT JOIN event_settings USING (sensor_type)
QUALIFY row_number() OVER (PARTITION BY sensor_type, label ORDER BY ts DESC, reading_id DESC) = 1
"""

REPORTING_SESSIONS = f"""
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY label ORDER BY ts) AS pause FROM {LABELLED_READINGS}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY label ORDER BY ts) AS session_no FROM paused
)
SELECT label, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count, count(*) - count(val) AS null_count
FROM numbered GROUP BY label, session_no HAVING max(ts) + 300 <= (SELECT max(ts) - 60 FROM paused)
"""

SILENCES = f"""
WITH moments AS (SELECT DISTINCT sensor_type, label, ts FROM {FINITE_READINGS})
SELECT sensor_type, label, ts AS last_ts, lead(ts) OVER (PARTITION BY sensor_type, label ORDER BY ts) AS resumed_ts,
       coalesce(resumed_ts, max(ts) OVER () - 60) - ts AS silent_seconds
FROM moments QUALIFY silent_seconds > 180
"""

FROZEN_RUNS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_type, label ORDER BY ts, reading_id) AS place,
           place - row_number() OVER (PARTITION BY sensor_type, label, val ORDER BY ts, reading_id) AS run_no
    FROM (SELECT DISTINCT * FROM {FINITE_READINGS})
)
SELECT arg_min(reading_id, place) AS first_reading_id, sensor_type, label, val, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS reading_count
FROM numbered GROUP BY sensor_type, label, val, run_no HAVING count(DISTINCT ts) >= 10
"""

TRAILING_OUTLIERS = f"""
SELECT reading_id, sensor_type, label, ts, val, count(*) OVER history AS history_count,
       avg(val) OVER history AS history_mean, (val - history_mean) / stddev_pop(val) OVER history AS z_score
FROM (SELECT DISTINCT * FROM {FINITE_READINGS})
WINDOW history AS (PARTITION BY sensor_type, label ORDER BY ts RANGE BETWEEN 600 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 10 AND min(val) OVER history < max(val) OVER history AND abs(z_score) > 4
"""

CLIPPED_BASELINES = f"""
WITH RECURSIVE passes AS (
    SELECT sensor_type, label, count(*) AS reading_count, list(val) AS kept, 0 AS round_count
    FROM {FINITE_READINGS} GROUP BY ALL
    UNION ALL
    SELECT sensor_type, label, reading_count, narrower, round_count + 1
    FROM (
        SELECT *, list_filter(kept, lambda v: abs(v - mean) <= 3.000001 * deviation) AS narrower
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    )
    WHERE round_count < 20 AND list_min(kept) < list_max(kept) AND length(narrower) < length(kept)
)
SELECT sensor_type, label, reading_count, length(kept) AS kept_count, list_avg(kept) AS mean,
       list_stddev_pop(kept) AS deviation, round_count
FROM passes QUALIFY round_count = max(round_count) OVER (PARTITION BY sensor_type, label)
"""

LATE_COUNTS = f"""
WITH behind AS (
    SELECT sensor_type,
           max(ts) OVER (PARTITION BY sensor_type, label ORDER BY epoch_us(received_at)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS behind_label,
           max(ts) OVER (PARTITION BY sensor_type ORDER BY epoch_us(received_at)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS behind_type
    FROM {LABELLED_READINGS}
)
SELECT sensor_type, delay_seconds, count(*) AS reading_count,
       count(*) FILTER (behind_label > delay_seconds) AS late_per_label,
       count(*) FILTER (behind_type > delay_seconds) AS late_per_type
FROM (SELECT *, unnest([0, 60, 180, 600, 3600]) AS delay_seconds FROM behind) GROUP BY ALL
"""

_FOLDED = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNLISTED_LABELS = f"""
SELECT sensor_type, label, count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts,
       min(list_min(list_filter(label_list, lambda entry: {_FOLDED.format("entry")} = {_FOLDED.format("label")})))
           AS likely_label
FROM {LABELLED_READINGS} JOIN mean_settings USING (sensor_type)
WHERE enabled AND NOT coalesce(list_contains(label_list, label), false) GROUP BY sensor_type, label
"""
