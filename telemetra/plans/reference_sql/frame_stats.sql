-- Per raw frame statistics of the payload read as unsigned bytes.
WITH f AS (
  SELECT event_id,
         list_transform(range(octet_length(payload)),
                        lambda i: ('0x' || substr(hex(payload), 2 * i + 1, 2))::BIGINT) AS b
  FROM frames
  WHERE event_type = 'RawFrame'
)
SELECT event_id, len(b)::BIGINT AS samples,
       coalesce(list_sum(b), 0)::BIGINT AS sample_sum,
       coalesce(list_sum(list_transform(b, lambda x: x * x)), 0)::BIGINT AS sample_sq_sum,
       coalesce(list_max(b), 0)::BIGINT AS peak,
       len(list_filter(b, lambda x: x > 0))::BIGINT AS nonzero,
       CASE WHEN len(b) > 0 THEN list_sum(b) / len(b) ELSE 0.0 END AS mean
FROM f
