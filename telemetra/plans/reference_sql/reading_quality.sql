-- Per stored sensor type: raw frames, frames with a reading, non-finite readings, frames without.
WITH r AS (
{{readings}}
), f AS (
  SELECT sensor_type, count(*) AS frames FROM frames WHERE event_type = 'RawFrame' GROUP BY 1
), q AS (
  SELECT sensor_type, count(*) AS with_reading,
         count(*) FILTER (WHERE isnan(value) OR isinf(value)) AS non_finite
  FROM r GROUP BY 1
)
SELECT f.sensor_type, f.frames, coalesce(q.with_reading, 0) AS with_reading,
       coalesce(q.non_finite, 0) AS non_finite, f.frames - coalesce(q.with_reading, 0) AS without_reading
FROM f LEFT JOIN q ON f.sensor_type IS NOT DISTINCT FROM q.sensor_type
