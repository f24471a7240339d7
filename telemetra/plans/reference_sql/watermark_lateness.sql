-- Per device: frames behind a 5 s watermark taken over all earlier arrivals.
WITH f AS (
  SELECT device_id, event_id, ingest_timestamp_ms,
         CASE WHEN sensor_timestamp_ms > 0 THEN sensor_timestamp_ms ELSE ingest_timestamp_ms END AS t
  FROM frames WHERE event_type = 'RawFrame'
), w AS (
  SELECT *, max(t) OVER (ORDER BY ingest_timestamp_ms, event_id, t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM f
)
SELECT device_id, count(*) AS frames, count(*) FILTER (WHERE t < wm) AS late_frames,
       coalesce(max(wm - t) FILTER (WHERE t < wm), 0) AS max_lag_ms
FROM w GROUP BY 1
