-- 1 and 5 minute epoch-aligned window means of power and env readings.
WITH r AS (
{{readings}}
), w AS (
  SELECT r.*, s.size AS window_size_ms,
         r.timestamp_ms - (((r.timestamp_ms % s.size) + s.size) % s.size) AS window_start_ms
  FROM r CROSS JOIN (VALUES (60000::BIGINT), (300000::BIGINT)) AS s(size)
  WHERE r.sensor_type IN ('VOLT', 'AMP', 'WATT', 'KWH', 'TEMP', 'HUMID', 'CO2', 'PM25')
)
SELECT device_id, sensor_type, window_start_ms, window_start_ms + window_size_ms AS window_end_ms,
       window_size_ms, count(*) AS "count", sum(value) / count(*) AS mean_value,
       'v1' AS feature_schema_version
FROM w
GROUP BY device_id, sensor_type, window_start_ms, window_size_ms
