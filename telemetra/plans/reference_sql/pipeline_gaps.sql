WITH sessions AS (
  SELECT DISTINCT device_id, session_id, sensor_type, start_ts_ms FROM session_rows
  WHERE sensor_type IN ('GRF', 'PLANTAR', 'SCANNER')
), judged AS (
  SELECT s.*, count(r.event_id) AS results, max(CASE WHEN NOT isnan(r.score) THEN r.score END) AS max_score
  FROM sessions s LEFT JOIN result_rows r
    ON r.device_id = s.device_id AND r.session_id = s.session_id AND r.start_ts_ms = s.start_ts_ms
   AND lower(r.sensor_type) = lower(s.sensor_type)
  GROUP BY ALL
), gaps AS (
  SELECT j.*, CASE WHEN results = 0 THEN 'unscored'
                   WHEN max_score >= 0.8 AND NOT EXISTS (
                     SELECT 1 FROM alert_rows a WHERE a.device_id = j.device_id AND a.session_id = j.session_id
                     AND a.start_ts_ms = j.start_ts_ms AND lower(a.sensor_type) = lower(j.sensor_type))
                   THEN 'alert_missing' END AS gap
  FROM judged j
)
SELECT device_id, session_id, sensor_type, start_ts_ms, gap, max_score FROM gaps WHERE gap IS NOT NULL
