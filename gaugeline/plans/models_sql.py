"""DuckDB SQL equivalents of the parts of :mod:`gaugeline.plans.models` that can be expressed in SQL."""

from gaugeline.plans.common_sql import (
    LABELLED_READINGS,
    IS_MAIN_TYPE,
    MINUTE_MEANS,
    floor_to,
)

DAILY_DRIFT = """
WITH inspected AS (
    SELECT * FROM (SELECT unnest(['pressure', 'temperature', 'humidity', 'vibration']) AS sensor_type,
                          unnest([pressure, temperature, humidity, vibration]) AS val FROM inspections)
    WHERE isfinite(val)
), edges AS (
    SELECT sensor_type, list_transform(range(1, 10), lambda k: sorted[(k * length(sorted) + 9) // 10]) AS edges
    FROM (SELECT sensor_type, list(val ORDER BY val) AS sorted FROM inspected GROUP BY ALL)
), binned AS (
    SELECT sensor_type, epoch_day, length(list_filter(edges, lambda edge: edge < val)) AS own_bin
    FROM (SELECT sensor_type, NULL AS epoch_day, val FROM inspected
          UNION ALL SELECT sensor_type, ts // 86400, val::FLOAT FROM sensor_readings WHERE isfinite(val))
    JOIN edges USING (sensor_type)
), shares AS (
    SELECT sensor_type, epoch_day, bin, count(*) AS total,
           (count(*) FILTER (own_bin = bin) + 1) / (count(*) + 10) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM binned) GROUP BY ALL
)
SELECT sensor_type, live.epoch_day, live.total AS reading_count,
       sum((live.share - base.share) * ln(live.share / base.share)) AS drift
FROM shares live JOIN shares base USING (sensor_type, bin)
WHERE live.epoch_day IS NOT NULL AND base.epoch_day IS NULL GROUP BY ALL
"""

_IS_HOLDOUT = "minute_start >= epoch(TIMESTAMPTZ '2025-10-27 00:00:00+00')"

# Holdout rows for the forecast model, without the predictions.
FORECAST_CASES = f"""
WITH {MINUTE_MEANS}
SELECT sensor_type, label, now.minute_start, now.mean AS current_mean, later.mean AS actual_mean
FROM minute_means now JOIN minute_means later USING (sensor_type, label)
WHERE later.minute_start = now.minute_start + 600 AND now.{_IS_HOLDOUT}
"""

# Holdout rows for the early warning model, without the risk scores.
RISK_CASES = f"""
WITH minutes AS (
    SELECT label, {floor_to("ts", 60)} AS minute_start, count(DISTINCT sensor_type) AS type_count,
           count(*) FILTER (enabled AND val > critical_threshold) > 0 AS critical
    FROM {LABELLED_READINGS} LEFT JOIN event_settings USING (sensor_type) WHERE {IS_MAIN_TYPE} AND val > 0 AND val < 1000 GROUP BY ALL
)
SELECT label, minute_start,
       count(*) FILTER (critical)
           OVER (PARTITION BY label ORDER BY minute_start RANGE BETWEEN 60 FOLLOWING AND 180 FOLLOWING) > 0
           AS turned_critical
FROM minutes QUALIFY type_count = 4 AND NOT critical AND {_IS_HOLDOUT}
"""
