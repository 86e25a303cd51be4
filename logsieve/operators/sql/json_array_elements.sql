-- One row per element of displays and actions wherever they are JSON arrays.
WITH a AS (
  SELECT "partition", "offset", 'displays' AS "array", json_extract(txt, '$.displays[*]') AS els
  FROM ({whole_objects}) w WHERE json_type(txt, '$.displays') = 'ARRAY'
  UNION ALL
  SELECT "partition", "offset", 'actions' AS "array", json_extract(txt, '$.actions[*]') AS els
  FROM ({whole_objects}) w WHERE json_type(txt, '$.actions') = 'ARRAY'),
e AS (SELECT "partition", "offset", "array", els, unnest(generate_series(1, len(els))) AS i FROM a)
SELECT "partition", "offset", "array", CAST(len(els) AS INTEGER) AS array_size, CAST(i - 1 AS INTEGER) AS element_index,
       json_type(els[i]) = 'NULL' AS is_null
FROM e
