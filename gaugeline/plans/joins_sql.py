"""DuckDB SQL equivalents of the queries in :mod:`gaugeline.plans.joins`."""

from gaugeline.plans.common_sql import (
    FLOAT_VALUES,
    IS_MAIN_TYPE,
    FINITE_READINGS,
    MINUTE_MEANS,
    cycles,
    floor_to,
)

_MATCHED_VALUES = """
    p.val::FLOAT AS pressure, (max(o.val) FILTER (o.sensor_type = 'temperature'))::FLOAT AS temperature,
    (max(o.val) FILTER (o.sensor_type = 'humidity'))::FLOAT AS humidity,
    (max(o.val) FILTER (o.sensor_type = 'vibration'))::FLOAT AS vibration"""

JOINED_SENSORS = f"SELECT record_key, label AS equipment_type, ts, {FLOAT_VALUES} FROM {cycles('sensor_readings')}"

JOINED_WITHIN_THREE_MINUTES = (
    f"{JOINED_SENSORS} WHERE ts - first_ts <= 180 AND last_ts - ts <= 180"
)

NEAREST_READINGS_JOIN = f"""
WITH leads AS (
    SELECT DISTINCT * FROM sensor_readings WHERE sensor_type = 'pressure'
), partners AS (
    SELECT p.reading_id, o.sensor_type, o.val FROM leads p JOIN sensor_readings o USING (record_key)
    WHERE o.{IS_MAIN_TYPE} AND o.sensor_type <> 'pressure' AND abs(o.ts - p.ts) <= 180
    QUALIFY row_number() OVER (PARTITION BY p.reading_id, o.sensor_type ORDER BY abs(o.ts - p.ts), o.reading_id) = 1
)
SELECT reading_id, record_key, label, ts, {_MATCHED_VALUES}, count(o.sensor_type)::INT AS partner_count
FROM leads p LEFT JOIN partners o USING (reading_id) GROUP BY ALL
"""

JOIN_KEY_AUDIT = f"""
WITH counted AS (
    SELECT record_key, count(*) FILTER (sensor_type = 'pressure') AS pressure_count,
           count(*) FILTER (sensor_type = 'temperature') AS temperature_count,
           count(*) FILTER (sensor_type = 'humidity') AS humidity_count,
           count(*) FILTER (sensor_type = 'vibration') AS vibration_count,
           pressure_count * temperature_count * humidity_count * vibration_count AS joined_rows,
           count(DISTINCT label) AS label_count, max(ts) - min(ts) AS spread_seconds
    FROM sensor_readings WHERE {IS_MAIN_TYPE} AND record_key IS NOT NULL GROUP BY record_key
)
SELECT * FROM counted WHERE joined_rows <> 1 OR label_count > 1 OR spread_seconds > 180
"""

LATEST_READINGS_JOIN = f"""
WITH leads AS (
    SELECT DISTINCT * FROM {FINITE_READINGS} WHERE sensor_type = 'pressure'
), points AS (
    SELECT sensor_type, label, ts, arg_max(val, reading_id) AS val FROM {FINITE_READINGS} GROUP BY ALL
), partners AS (
    SELECT p.reading_id, o.sensor_type, o.val, p.ts - o.ts AS age
    FROM (SELECT *, unnest(['temperature', 'humidity', 'vibration']) AS wanted FROM leads) p
    ASOF JOIN points o ON o.label = p.label AND o.sensor_type = p.wanted AND o.ts <= p.ts
)
SELECT p.reading_id, label, ts, {_MATCHED_VALUES}, max(age) AS oldest_age_seconds
FROM leads p LEFT JOIN partners o ON o.reading_id = p.reading_id AND age <= 180 GROUP BY ALL
"""

CORRELATIONS = f"""
WITH {MINUTE_MEANS}
SELECT label, a.sensor_type AS type_a, b.sensor_type AS type_b, count(*) AS minute_count,
       CASE WHEN least(stddev_pop(a.mean), stddev_pop(b.mean)) >= 1e-6 THEN corr(a.mean, b.mean) END AS correlation
FROM minute_means a JOIN minute_means b USING (label, minute_start)
WHERE a.sensor_type < b.sensor_type GROUP BY ALL HAVING count(*) >= 10
"""

SAMPLE_PAIRS = """
SELECT label, inlet_id, outlet_id, greatest(i.ts, o.ts) AS ts,
       CASE WHEN isfinite(i.gas.h2) AND isfinite(i.gas.n2) AND isfinite(o.gas.nh3)
            THEN o.gas.nh3 / nullif(i.gas.h2 + i.gas.n2, 0) END AS efficiency
FROM reactor_inlet i JOIN reactor_outlet o USING (label) WHERE abs(i.ts - o.ts) <= 30
"""

HOURLY_EFFICIENCY = f"""
SELECT label, {floor_to("ts", 3600)} AS hour_start, count(*) AS pair_count, count(efficiency) AS rated_count,
       avg(efficiency) AS mean_efficiency, min(efficiency) AS min_efficiency, max(efficiency) AS max_efficiency
FROM ({SAMPLE_PAIRS}) GROUP BY ALL
"""

UNMATCHED_SAMPLES = """
WITH samples AS (
    SELECT 'inlet' AS side, inlet_id AS sample_id, label, ts FROM reactor_inlet
    UNION SELECT 'outlet', outlet_id, label, ts FROM reactor_outlet
)
SELECT s.*, min(abs(s.ts - o.ts)) AS nearest_seconds
FROM samples s LEFT JOIN samples o ON o.label = s.label AND o.side <> s.side
GROUP BY ALL HAVING nearest_seconds IS NULL OR nearest_seconds > 30
"""

EFFICIENCY_REGRESSION = f"""
WITH {MINUTE_MEANS}, efficiencies AS (
    SELECT label, {floor_to("ts", 60)} AS minute_start, avg(efficiency) AS e
    FROM ({SAMPLE_PAIRS}) WHERE efficiency IS NOT NULL GROUP BY ALL
), minutes AS (
    SELECT label, e, p.mean AS p, t.mean AS t
    FROM efficiencies JOIN minute_means p USING (label, minute_start) JOIN minute_means t USING (label, minute_start)
    WHERE p.sensor_type = 'pressure' AND t.sensor_type = 'temperature'
), fits AS (
    SELECT label, count(*) AS minute_count,
           CASE WHEN least(stddev_pop(p), stddev_pop(t)) >= 1e-6 AND corr(p, t) ** 2 <= 0.9999
                THEN 1 - corr(p, t) ** 2 END AS unshared,
           (regr_slope(e, p) - regr_slope(e, t) * regr_slope(t, p)) / unshared AS pressure_slope,
           (regr_slope(e, t) - regr_slope(e, p) * regr_slope(p, t)) / unshared AS temperature_slope,
           avg(e) - pressure_slope * avg(p) - temperature_slope * avg(t) AS intercept
    FROM minutes GROUP BY label HAVING count(*) >= 10
)
SELECT label, minute_count, intercept, pressure_slope, temperature_slope FROM fits
"""
