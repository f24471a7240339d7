WITH newest AS (
  SELECT * FROM power_windows WHERE sensor_type = 'WATT' AND window_size_ms = 60000
  QUALIFY row_number() OVER (PARTITION BY device_id, window_start_ms ORDER BY inserted_at DESC, count DESC, mean_value DESC) = 1
), placed AS (
  SELECT w.device_id, w.mean_value, make_timestamp(w.window_start_ms * 1000) AS began,
         (SELECT regexp_replace(d.location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM devices d
          WHERE d.id = w.device_id AND d.updated_at <= make_timestamp(w.window_start_ms * 1000)
          ORDER BY d.updated_at DESC, d.location DESC, d.sensors DESC, d.status DESC LIMIT 1) AS location
  FROM newest w WHERE isfinite(w.mean_value)
), hours AS (
  SELECT location, began::DATE AS day, date_trunc('hour', began) AS hour, sum(mean_value) / 60000 AS kwh
  FROM placed GROUP BY ALL
), peaks AS (
  SELECT location, day, max(kwh) AS peak_hour_kwh, first(hour ORDER BY kwh DESC, hour) AS peak_hour FROM hours GROUP BY ALL
)
SELECT p.location, p.day, devices, energy_kwh, peak_hour_kwh, peak_hour
FROM peaks p JOIN (SELECT location, began::DATE AS day, count(DISTINCT device_id) AS devices,
                          sum(mean_value) / 60000 AS energy_kwh FROM placed GROUP BY ALL) d
  ON p.location IS NOT DISTINCT FROM d.location AND p.day = d.day
