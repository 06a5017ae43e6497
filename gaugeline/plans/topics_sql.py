"""DuckDB SQL equivalents of the queries in :mod:`gaugeline.plans.topics`."""

from gaugeline.plans.common_sql import DECODED, FRAMES, parse_frames, utf8_text

DECODED_READINGS = f"""
WITH {DECODED}
SELECT topic, partition_no, offset_no, schema_no, {utf8_text("record_key")} AS record_key, label, ts, val
FROM readable
"""

QUARANTINED_RECORDS = f"""
WITH {DECODED}
SELECT topic, partition_no, offset_no, octet_length(record_value)::INT AS value_bytes, reason
FROM decoded WHERE reason IS NOT NULL
"""

RECORDS_AS_WRITTEN = f"""
WITH {FRAMES}, versioned AS (
    SELECT f.*, version_no, schema_text
    FROM frames f LEFT JOIN schema_versions v ON v.schema_no = f.schema_no AND subject = topic || '-value'
)
SELECT topic, partition_no, offset_no,
       CASE WHEN fault IS NOT NULL THEN 'bad_frame' WHEN version_no IS NULL THEN 'unknown_schema'
            WHEN complete THEN 'ok' ELSE 'bad_payload' END AS outcome,
       version_no, label, ts, val
FROM {parse_frames("versioned")}
"""

RECOVERED_RECORDS = f"""
SELECT topic, partition_no AS source_partition, offset_no AS source_offset, {utf8_text("record_key")} AS record_key,
       label, ts, val
FROM topic_records
JOIN ({RECORDS_AS_WRITTEN}) USING (topic, partition_no, offset_no)
JOIN ({QUARANTINED_RECORDS}) USING (topic, partition_no, offset_no)
WHERE outcome = 'ok'
"""

ARCHIVED_READINGS = f"""
WITH {DECODED}
SELECT sensor_type, {utf8_text("record_key")} AS record_key, label, ts, val,
       epoch_us(min(broker_time)) // 1000 AS first_received_ms, count(*) AS copies
FROM readable GROUP BY ALL
"""

DELIVERIES_AFTER_START = f"""
WITH {DECODED}, positioned AS (
    SELECT *, max(offset_no) FILTER (run_no = 1) OVER (PARTITION BY topic, partition_no) AS end_offset FROM decoded
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS record_count,
       count(*) FILTER (reason IS NULL) AS readable_count, max(ts) AS newest_ts
FROM positioned WHERE run_no = 2 AND (end_offset IS NULL OR offset_no > end_offset) GROUP BY ALL
"""

MISSING_OFFSETS = """
WITH neighbours AS (
    SELECT *, lead(offset_no) OVER w AS next_offset, lead(broker_time) OVER w AS next_time
    FROM topic_records WINDOW w AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
SELECT topic, partition_no, offset_no + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - offset_no - 1 AS missing_count,
       epoch_us(broker_time) // 1000 AS before_ms, epoch_us(next_time) // 1000 AS after_ms
FROM neighbours WHERE next_offset - offset_no > 1
"""

SCHEMA_USAGE = f"""
WITH {FRAMES}
SELECT topic, f.schema_no, v.version_no,
       CASE WHEN v.schema_no IS NULL THEN 'unregistered'
            WHEN n.schema_no IS NULL THEN 'outdated' ELSE 'newest' END AS standing,
       count(*) AS record_count, sum(octet_length(record_value))::BIGINT AS total_bytes,
       epoch_us(max(broker_time)) // 1000 AS last_seen_ms
FROM frames f
LEFT JOIN schema_versions v ON v.schema_no = f.schema_no AND v.subject = topic || '-value'
LEFT JOIN newest n ON n.schema_no = v.schema_no
WHERE fault IS NULL GROUP BY ALL
"""
