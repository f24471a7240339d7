-- The ten newest stored raw rows; preview is the longest character prefix of at most 200 bytes.
WITH t AS (
  SELECT ts, source, event_id, payload FROM raw_archive
  ORDER BY ts DESC, event_id DESC, payload DESC
  LIMIT 10
)
SELECT row_number() OVER (ORDER BY ts DESC, event_id DESC, payload DESC) AS position,
       ts, source, event_id,
       left(payload, list_max(list_filter(range(0, 201),
                                          lambda k: strlen(left(payload, k)) <= 200))) AS preview
FROM t
