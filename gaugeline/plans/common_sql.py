"""Shared DuckDB SQL fragments: expressions, subqueries and CTEs."""

IS_MAIN_TYPE = "sensor_type IN ('pressure', 'temperature', 'humidity', 'vibration')"
LABELLED_READINGS = "(SELECT * FROM sensor_readings WHERE label IS NOT NULL)"
FINITE_READINGS = (
    "(SELECT * FROM sensor_readings WHERE label IS NOT NULL AND isfinite(val))"
)
READINGS_RUN = (
    "CASE WHEN received_at < TIMESTAMPTZ '2025-10-26 00:00:00+00' THEN 1 ELSE 2 END"
)


def floor_to(seconds: str, interval: int | str) -> str:
    """Return SQL that floors ``seconds`` to a multiple of ``interval``, including for negative values."""
    return f"({seconds} - (({seconds} % {interval}) + {interval}) % {interval})"


def explode_windows(relation: str) -> str:
    """Return a subquery that explodes each row into its two sliding windows, identified by ``window_end``."""
    return f"(SELECT *, {floor_to('ts', 60)} + unnest([60, 120]) AS window_end FROM {relation})"


def utf8_text(bytes_expr: str) -> str:
    """Return SQL that decodes UTF-8 bytes, mapping DuckDB's ``?`` for invalid input to the library's U+FFFD."""
    return f"coalesce(try(decode({bytes_expr})), replace(decode({bytes_expr}, 'replace'), '?', chr(65533)))"


def _decode_zigzag(hex_expr: str) -> str:
    """Return SQL that decodes an Avro zigzag varint from a hex string."""
    unsigned = f"""list_sum(list_transform(range(length({hex_expr}) // 2),
        lambda i: (('0x' || substr({hex_expr}, 2 * i + 1, 2))::INT & 127)::HUGEINT << (7 * i)))"""
    return f"CASE WHEN {unsigned} % 2 = 0 THEN {unsigned} // 2 ELSE -({unsigned} + 1) // 2 END"


def parse_frames(relation: str) -> str:
    """Return a subquery that parses each frame's hex Avro ``payload`` into a reading using its ``schema_text``."""
    varint_pattern = "(?:[89A-F].){0,9}[0-7]."
    big_endian = "unhex(array_to_string(list_reverse(regexp_extract_all(substr(tail, 3, width), '..')), ''))::BIT"
    return f"""(
    WITH cut AS (
        SELECT *, regexp_extract(payload, '^({varint_pattern})(?:00|02({varint_pattern}))(.*)', ['stamp', 'size', 'rest']) AS part,
               CASE WHEN contains(schema_text, '"float"') THEN 8 ELSE 16 END AS width
        FROM {relation}
    ), sized AS (
        SELECT *, part.stamp AS stamp, part.size AS size, part.rest AS rest FROM cut
    ), labelled AS (
        SELECT *, 2 * coalesce({_decode_zigzag("size")}, 0) AS label_digits FROM sized
    ), tailed AS (
        SELECT *, CASE WHEN stamp <> '' AND label_digits BETWEEN 0 AND length(rest)
                       THEN substr(rest, label_digits::BIGINT + 1) END AS tail
        FROM labelled
    ), checked AS (
        SELECT *, coalesce(schema_text IS NOT NULL
                           AND (tail LIKE '00%' OR (tail LIKE '02%' AND length(tail) >= 2 + width)), false) AS complete
        FROM tailed
    )
    SELECT *,
           CASE WHEN complete THEN ({_decode_zigzag("stamp")})::BIGINT END AS ts,
           CASE WHEN complete AND size <> '' THEN {utf8_text("unhex(left(rest, label_digits::BIGINT))")} END AS label,
           CASE WHEN complete AND tail LIKE '02%' THEN
               CASE WHEN width = 8 THEN {big_endian}::FLOAT::DOUBLE ELSE {big_endian}::DOUBLE END
           END AS val
    FROM checked)"""


FRAMES = """
frames AS (
    SELECT *,
           CASE WHEN record_value IS NULL THEN 'no_value'
                WHEN octet_length(record_value) < 5 THEN 'short_header'
                WHEN NOT starts_with(hex(record_value), '00') THEN 'bad_magic' END AS fault,
           CASE WHEN fault IS NULL THEN unhex(substr(hex(record_value), 3, 8))::BIT::INT::BIGINT END AS schema_no,
           CASE WHEN fault IS NULL THEN substr(hex(record_value), 11) END AS payload,
           CASE WHEN broker_time < TIMESTAMPTZ '2025-10-29 00:00:00+00' THEN 1 ELSE 2 END AS run_no
    FROM topic_records
), newest AS (
    SELECT * FROM schema_versions QUALIFY version_no = max(version_no) OVER (PARTITION BY subject)
)"""

DECODED = f"""{FRAMES},
decoded AS MATERIALIZED (
    SELECT topic, partition_no, offset_no, broker_time, record_key, record_value, schema_no, run_no, label, ts, val,
           coalesce(fault, CASE WHEN schema_text IS NULL THEN 'no_schema'
                                WHEN NOT complete THEN 'bad_payload' END) AS reason
    FROM {parse_frames("(SELECT frames.*, schema_text FROM frames LEFT JOIN newest ON subject = topic || '-value')")}
), readable AS (
    SELECT *, topic AS sensor_type FROM decoded WHERE reason IS NULL
)"""

SEVERITY = """CASE WHEN val > critical_threshold AND NOT isnan(val) THEN 'critical'
    WHEN val > warning_threshold AND NOT isnan(val) THEN 'warning' ELSE 'normal' END"""

_DIGITS = "trim(replace(regexp_extract(abs(val)::VARCHAR, '^[0-9.]+'), '.', ''), '0')"
_VALUE_TEXT = f"""CASE WHEN isinf(val) THEN 'Infinity'
    WHEN val = 0 OR (abs(val) >= 0.001 AND abs(val) < 1e7) THEN val::VARCHAR
    ELSE if(val < 0, '-', '') || left({_DIGITS}, 1) || '.' || coalesce(nullif(substr({_DIGITS}, 2), ''), '0')
         || 'E' || split_part(printf('%.15e', val), 'e', 2)::INT END"""
TITLE = f"""upper(severity) || ': ' || sensor_type || ' value ' || {_VALUE_TEXT} || ' exceeds ' || severity
    || ' threshold for sensor ' || coalesce(label, 'null')"""


def events(
    relation: str,
    order_by: str,
    settings: str = "event_settings",
    keys: str = "",
    idle_seconds: int | None = None,
) -> str:
    """Return CTEs ending in ``events`` that recursively select the next alarm reading after each event's cooldown."""
    partition_by = f"{keys} sensor_type, label"
    was_idle = (
        "false"
        if idle_seconds is None
        else f"ts - lag(ts) OVER in_order > {idle_seconds}"
    )
    return f"""
judged AS (
    SELECT *, {SEVERITY} AS severity, row_number() OVER in_order AS place, {was_idle} AS was_idle
    FROM {relation} JOIN {settings} USING (sensor_type) WHERE enabled AND val IS NOT NULL
    WINDOW in_order AS (PARTITION BY {partition_by} ORDER BY {order_by})
), stretches AS (
    SELECT *, sum(if(severity = 'normal' OR was_idle, 1, 0)) OVER (PARTITION BY {partition_by} ORDER BY place) AS stretch
    FROM judged QUALIFY severity <> 'normal'
), alarms AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {partition_by}, stretch, severity) AS chain FROM stretches
), raised AS (
    SELECT chain, min(place) AS place, arg_min(ts, place) AS ts FROM alarms WHERE cooldown_ms IS NOT NULL GROUP BY chain
    UNION ALL
    SELECT a.chain, min(a.place), arg_min(a.ts, a.place)
    FROM raised r JOIN alarms a ON a.chain = r.chain AND a.place > r.place AND (a.ts - r.ts) * 1000 >= a.cooldown_ms
    GROUP BY a.chain
), events AS (
    SELECT * FROM alarms WHERE cooldown_ms IS NULL
    UNION ALL
    SELECT * FROM alarms SEMI JOIN raised USING (chain, place)
)"""


def cycles(relation: str, extra_columns: str = "") -> str:
    """Return a subquery that joins the four main sensor types on ``record_key``, keeping values as doubles."""
    return f"""(
    SELECT p.record_key, p.label, p.ts, p.val AS pressure, t.val AS temperature, h.val AS humidity, v.val AS vibration,
           least(p.ts, t.ts, h.ts, v.ts) AS first_ts, greatest(p.ts, t.ts, h.ts, v.ts) AS last_ts, {extra_columns}
    FROM {relation} p JOIN {relation} t USING (record_key) JOIN {relation} h USING (record_key) JOIN {relation} v USING (record_key)
    WHERE p.sensor_type = 'pressure' AND t.sensor_type = 'temperature'
      AND h.sensor_type = 'humidity' AND v.sensor_type = 'vibration')"""


FLOAT_VALUES = """pressure::FLOAT AS pressure, temperature::FLOAT AS temperature,
    humidity::FLOAT AS humidity, vibration::FLOAT AS vibration"""

MINUTE_MEANS = f"""
minute_means AS (
    SELECT sensor_type, label, {floor_to("ts", 60)} AS minute_start, avg(val) AS mean
    FROM {LABELLED_READINGS} WHERE {IS_MAIN_TYPE} AND val > 0 AND val < 1000 GROUP BY ALL
)"""
