-- Alert ids whose latest creation is after 2026-11-15 00:00 UTC.
WITH a AS (SELECT event_id, max(created_at) AS created_at FROM alert_rows GROUP BY 1)
SELECT count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2026-11-15 00:00:00+00') AS alerts_24h FROM a
