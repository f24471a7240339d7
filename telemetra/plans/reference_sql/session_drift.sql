-- Per device: stored session keys against sessions recomputed from raw frames.
WITH rec AS (
{{session_features}}
), s AS (
  SELECT DISTINCT device_id, session_id, sensor_type, start_ts_ms FROM session_rows
), r AS (
  SELECT DISTINCT device_id, session_id, sensor_type, start_ts_ms FROM rec
), j AS (
  SELECT coalesce(s.device_id, r.device_id) AS device_id, s.device_id IS NOT NULL AS in_store,
         r.device_id IS NOT NULL AS in_frames
  FROM s FULL OUTER JOIN r
    ON s.device_id = r.device_id AND s.session_id = r.session_id
   AND s.sensor_type = r.sensor_type AND s.start_ts_ms = r.start_ts_ms
)
SELECT device_id, count(*) FILTER (WHERE in_store) AS stored,
       count(*) FILTER (WHERE in_frames) AS recomputed,
       count(*) FILTER (WHERE in_store AND in_frames) AS matched,
       count(*) FILTER (WHERE in_store AND NOT in_frames) AS only_stored,
       count(*) FILTER (WHERE in_frames AND NOT in_store) AS only_recomputed
FROM j GROUP BY 1
