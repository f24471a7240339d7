-- Rows per fact table and tier: cold once time + 7 days <= 2026-11-16 00:00 UTC.
WITH t AS (
  SELECT 'raw_archive' AS table_name, ts AS time FROM raw_archive
  UNION ALL SELECT 'session_rows', inserted_at FROM session_rows
  UNION ALL SELECT 'result_rows', created_at FROM result_rows
  UNION ALL SELECT 'alert_rows', created_at FROM alert_rows
  UNION ALL SELECT 'env_windows', inserted_at FROM env_windows
  UNION ALL SELECT 'power_windows', inserted_at FROM power_windows
)
SELECT table_name,
       CASE WHEN time + INTERVAL 7 DAY <= TIMESTAMPTZ '2026-11-16 00:00:00+00' THEN 'cold' ELSE 'hot' END
         AS tier,
       count(*) AS "rows"
FROM t GROUP BY 1, 2
