-- Per device, sensor and UTC day of event time: readings and statistics of the finite ones.
WITH r AS (
{{readings}}
)
SELECT device_id, sensor_type,
       CAST(make_timestamp((timestamp_ms - (timestamp_ms % 86400000)) * 1000) AS DATE) AS day,
       count(*) AS readings,
       count(*) FILTER (WHERE isnan(value) OR isinf(value)) AS non_finite,
       min(value) FILTER (WHERE NOT (isnan(value) OR isinf(value))) AS min_value,
       max(value) FILTER (WHERE NOT (isnan(value) OR isinf(value))) AS max_value,
       avg(value) FILTER (WHERE NOT (isnan(value) OR isinf(value))) AS mean_value
FROM r GROUP BY 1, 2, 3
