WITH windows AS (
  SELECT 'env' AS domain, * FROM env_windows UNION ALL SELECT 'power', * FROM power_windows
), newest AS (
  SELECT * FROM windows
  QUALIFY row_number() OVER (PARTITION BY domain, device_id, sensor_type, window_start_ms, window_size_ms
                             ORDER BY inserted_at DESC, count DESC, mean_value DESC) = 1
), kept AS (
  SELECT * FROM newest WHERE isfinite(mean_value)
), based AS (
  SELECT *, count(*) OVER week AS baseline_count, avg(mean_value) OVER week AS m, stddev_pop(mean_value) OVER week AS s
  FROM kept
  WINDOW week AS (PARTITION BY domain, device_id, sensor_type, window_size_ms ORDER BY window_start_ms
                  RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING)
), compared AS (
  SELECT *, CASE WHEN greatest(s, abs(m) / 100) = 0 THEN 0 ELSE (mean_value - m) / greatest(s, abs(m) / 100) END AS deviation
  FROM based WHERE baseline_count >= 5
)
SELECT domain, device_id, sensor_type, window_start_ms, window_size_ms, mean_value, baseline_count, m AS baseline_mean,
       deviation, abs(deviation) > 3 AS anomaly
FROM compared
