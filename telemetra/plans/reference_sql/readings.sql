-- One numeric reading per raw frame that holds one (text, JSON object, array or string).
WITH f AS (
  SELECT event_id, device_id, sensor_type,
         CASE WHEN sensor_timestamp_ms > 0 THEN sensor_timestamp_ms ELSE ingest_timestamp_ms END AS t,
         regexp_replace(try(decode(payload)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS txt
  FROM frames
  WHERE event_type = 'RawFrame'
), j AS (
  SELECT *, txt <> '' AND left(txt, 1) IN ('{', '[', '"') AS is_json,
         CASE WHEN left(txt, 1) IN ('{', '[', '"') AND json_valid(txt) THEN txt::JSON END AS doc
  FROM f
), c AS (
  SELECT *,
    list_transform(
      CASE WHEN left(txt, 1) = '{' THEN ['$.value', '$.reading', '$.sensor_value', '$.v']
           WHEN left(txt, 1) = '[' THEN ['$[0]']
           ELSE ['$'] END,
      lambda p: CASE
        WHEN json_type(doc, p) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
          THEN TRY_CAST(json_extract_string(doc, p) AS DOUBLE)
        WHEN json_type(doc, p) = 'VARCHAR'
             AND regexp_full_match(
                   regexp_replace(json_extract_string(doc, p), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                   '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
          THEN TRY_CAST(regexp_replace(json_extract_string(doc, p),
                                       '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
      END) AS candidates
  FROM j
)
SELECT event_id, device_id, sensor_type, t AS timestamp_ms,
       CASE WHEN is_json THEN list_filter(candidates, lambda x: x IS NOT NULL)[1]
            WHEN regexp_full_match(txt, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(txt AS DOUBLE)
       END AS value
FROM c
WHERE txt IS NOT NULL AND txt <> ''
  AND (CASE WHEN is_json THEN list_filter(candidates, lambda x: x IS NOT NULL)[1]
            WHEN regexp_full_match(txt, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(txt AS DOUBLE)
       END) IS NOT NULL
