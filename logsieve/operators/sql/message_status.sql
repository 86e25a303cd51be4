-- Routing status of every message of ods_base_log, from DuckDB's JSON functions.
WITH t AS (
  SELECT topic, "partition", "offset", value, try(decode(value)) AS txt FROM ods_base_log)
SELECT topic, "partition", "offset", txt,
  CASE
    WHEN value IS NULL OR regexp_matches(coalesce(txt, ''), '^[ \t\n\r\x0b\x0c]*$') AND txt IS NOT NULL THEN 'empty'
    WHEN txt IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT' THEN 'malformed'
    WHEN json_type(txt, '$.err') = 'OBJECT' THEN 'error'
    WHEN coalesce(json_type(txt, '$.err'), 'NULL') <> 'NULL' THEN 'malformed'
    WHEN coalesce(json_type(txt, '$.common'), 'NULL') NOT IN ('OBJECT', 'NULL')
      OR coalesce(json_type(txt, '$.page'), 'NULL') NOT IN ('OBJECT', 'NULL')
      OR coalesce(json_type(txt, '$.start'), 'NULL') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
    WHEN coalesce(json_type(txt, '$.displays'), 'NULL') NOT IN ('ARRAY', 'NULL')
      OR coalesce(json_type(txt, '$.actions'), 'NULL') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
    WHEN json_type(txt, '$.displays') = 'ARRAY'
      AND list_bool_or(list_transform(json_extract(txt, '$.displays[*]'),
                                      lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) THEN 'malformed'
    WHEN json_type(txt, '$.actions') = 'ARRAY'
      AND list_bool_or(list_transform(json_extract(txt, '$.actions[*]'),
                                      lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) THEN 'malformed'
    WHEN coalesce(json_type(txt, '$.common'), 'NULL') = 'NULL' THEN 'missing_common'
    WHEN coalesce(json_type(txt, '$.page'), 'NULL') = 'NULL'
      AND coalesce(json_type(txt, '$.start'), 'NULL') = 'NULL' THEN 'unrouted'
    ELSE 'ok'
  END AS status
FROM t
