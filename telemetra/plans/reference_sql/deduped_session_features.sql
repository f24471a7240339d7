-- Idle-gap sessions over raw frames after keeping each event id's earliest-ingest copy.
WITH once AS (
  SELECT * FROM frames
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_timestamp_ms) = 1
), f AS (
  SELECT device_id, session_id, sensor_type, event_id,
         CASE WHEN sensor_timestamp_ms > 0 THEN sensor_timestamp_ms ELSE ingest_timestamp_ms END AS t,
         list_transform(range(octet_length(payload)),
                        lambda i: ('0x' || substr(hex(payload), 2 * i + 1, 2))::BIGINT) AS b
  FROM once
  WHERE event_type = 'RawFrame'
), s AS (
  SELECT *, len(b) AS n1,
         coalesce(list_sum(b), 0)::BIGINT AS s1,
         coalesce(list_sum(list_transform(b, lambda x: x * x)), 0)::BIGINT AS q1,
         coalesce(list_max(b), 0)::BIGINT AS p1,
         len(list_filter(b, lambda x: x > 0)) AS c1
  FROM f
), g AS (
  SELECT *, CASE WHEN n1 > 0 THEN s1 / n1 ELSE 0.0 END AS m1,
         CASE WHEN t - lag(t) OVER w > 5000 THEN 1 ELSE 0 END AS brk
  FROM s
  WINDOW w AS (PARTITION BY device_id, session_id, sensor_type ORDER BY t, event_id)
), h AS (
  SELECT *, sum(brk) OVER (PARTITION BY device_id, session_id, sensor_type ORDER BY t, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
  FROM g
), a AS (
  SELECT device_id, session_id, sensor_type, min(t) AS start_ts_ms, max(t) AS end_ts_ms,
         count(*) AS cnt, sum(n1) AS n, sum(s1) AS s, sum(q1) AS q, sum(c1) AS c, max(p1) AS peak,
         arg_min(m1, (t, event_id)) AS first_mean, arg_max(m1, (t, event_id)) AS last_mean
  FROM h
  GROUP BY device_id, session_id, sensor_type, sno
)
SELECT device_id, session_id, sensor_type, start_ts_ms, end_ts_ms,
       end_ts_ms - start_ts_ms AS duration_ms, cnt AS "count",
       CASE WHEN n > 0 THEN s / n ELSE 0.0 END AS mean_payload_bytes,
       CASE WHEN n > 0 THEN sqrt(greatest(q / n - (s / n) * (s / n), 0.0)) ELSE 0.0 END
         AS std_payload_bytes,
       peak AS peak_payload_bytes, s::DOUBLE AS impulse_payload_bytes,
       CASE WHEN n > 0 THEN c / n ELSE 0.0 END AS contact_ratio,
       (last_mean - first_mean) / (greatest(1, end_ts_ms - start_ts_ms) / 1000.0) AS loading_rate,
       'v1' AS feature_schema_version
FROM a
