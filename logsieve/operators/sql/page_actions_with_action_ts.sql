-- One flat row per non-null actions element of a valid log with a page, stamped with the log's
-- time, and the element's own time last.
WITH a AS (
  SELECT txt, n, unnest(acts) AS el, unnest(n[6:]) AS action_ts
  FROM ({long_leaves}) l
  WHERE status = 'ok' AND has_page)
SELECT json_extract_string(txt, '$.common.mid') AS mid, json_extract_string(txt, '$.common.uid') AS user_id,
       json_extract_string(txt, '$.common.ar') AS province_id, json_extract_string(txt, '$.common.ch') AS channel,
       json_extract_string(txt, '$.common.is_new') AS is_new, json_extract_string(txt, '$.common.md') AS model,
       json_extract_string(txt, '$.common.ba') AS brand, json_extract_string(txt, '$.common.os') AS operate_system,
       json_extract_string(txt, '$.common.vc') AS version_code,
       json_extract_string(txt, '$.page.page_id') AS page_id, json_extract_string(txt, '$.page.last_page_id') AS last_page_id,
       json_extract_string(txt, '$.page.item') AS page_item, json_extract_string(txt, '$.page.item_type') AS page_item_type,
       n[2] AS during_time, json_extract_string(txt, '$.page.source_type') AS sourceType,
       json_extract_string(el, '$.action_id') AS action_id, json_extract_string(el, '$.item') AS action_item,
       json_extract_string(el, '$.item_type') AS action_item_type, n[1] AS ts, action_ts
FROM a
