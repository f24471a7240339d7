-- Raw rows inserted within the second before the newest insert.
SELECT count(*) AS "rows" FROM raw_archive
WHERE ts > (SELECT max(ts) FROM raw_archive) - INTERVAL 1 SECOND
