WITH begins AS (
  SELECT topic, partition, min("offset") AS first_offset
  FROM messages
  WHERE msg_ts >= TIMESTAMP '2026-11-09 00:00:00' AND topic IN ('rawframes', 'rawframes-processed')
  GROUP BY topic, partition
)
SELECT m.* FROM messages m JOIN begins b USING (topic, partition) WHERE m."offset" >= b.first_offset
