-- Per device and UTC hour of event time: frames, events, sessions, bytes and late frames.
WITH f AS (
  SELECT *, CASE WHEN sensor_timestamp_ms > 0 THEN sensor_timestamp_ms ELSE ingest_timestamp_ms END AS t
  FROM frames WHERE event_type = 'RawFrame'
)
SELECT device_id, make_timestamp((t - (t % 3600000)) * 1000) AS hour_start,
       count(*) AS frames, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT CASE WHEN regexp_replace(session_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
                           THEN session_id END) AS sessions,
       sum(octet_length(payload))::BIGINT AS payload_bytes,
       count(*) FILTER (WHERE ingest_timestamp_ms - t > 60000) AS late_frames
FROM f GROUP BY 1, 2
