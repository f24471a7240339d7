-- Thirty one-second insert counts ending at the newest insert, zero-filled.
WITH m AS (SELECT max(ts) AS as_of FROM raw_archive), k AS (SELECT range AS k FROM range(30))
SELECT m.as_of - k.k * INTERVAL 1 SECOND AS second_end,
       (SELECT count(*) FROM raw_archive r
        WHERE r.ts > m.as_of - (k.k + 1) * INTERVAL 1 SECOND AND r.ts <= m.as_of - k.k * INTERVAL 1 SECOND)
       AS "rows"
FROM m, k
