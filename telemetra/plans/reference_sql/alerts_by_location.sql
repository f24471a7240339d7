-- Alerts per current device location and label.
WITH a AS (
  SELECT * FROM alert_rows
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at DESC, label DESC) = 1
), d AS (
  SELECT id, location FROM devices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, location DESC, sensors DESC,
                             status DESC) = 1
)
SELECT d.location, a.label, count(*) AS alerts, count(DISTINCT a.device_id) AS devices
FROM a LEFT JOIN d ON a.device_id = d.id GROUP BY 1, 2
