-- Output rows and distinct source messages per topic of the split, from each message's status and
-- the number of non-null elements of its arrays.
WITH s AS (
  SELECT "partition", "offset",
         json_type(txt, '$.page') = 'OBJECT' AS has_page, json_type(txt, '$.start') = 'OBJECT' AS has_start,
         CASE WHEN json_type(txt, '$.displays') = 'ARRAY'
              THEN len(list_filter(json_extract(txt, '$.displays[*]'), lambda x: json_type(x) <> 'NULL')) ELSE 0 END
           AS displays,
         CASE WHEN json_type(txt, '$.actions') = 'ARRAY'
              THEN len(list_filter(json_extract(txt, '$.actions[*]'), lambda x: json_type(x) <> 'NULL')) ELSE 0 END
           AS actions
  FROM ({message_status}) m
  WHERE status = 'ok'),
r AS (
  SELECT 'DWD_PAGE_LOG_TOPIC' AS topic, "partition", "offset", 1 AS n FROM s WHERE has_page
  UNION ALL
  SELECT 'DWD_PAGE_DISPLAY_TOPIC', "partition", "offset", displays FROM s WHERE has_page AND displays > 0
  UNION ALL
  SELECT 'DWD_PAGE_ACTION_TOPIC', "partition", "offset", actions FROM s WHERE has_page AND actions > 0
  UNION ALL
  SELECT 'DWD_START_LOG_TOPIC', "partition", "offset", 1 FROM s WHERE has_start
  UNION ALL
  SELECT CASE WHEN status = 'error' THEN 'DWD_ERROR_LOG_TOPIC' ELSE '_rejects' END, "partition", "offset", 1
  FROM ({message_status}) m
  WHERE status <> 'ok')
SELECT topic, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT ("partition", "offset")) AS messages
FROM r
GROUP BY topic
