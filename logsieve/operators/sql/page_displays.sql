-- One flat row per non-null displays element of a valid log with a page; brand follows version_code.
WITH d AS (
  SELECT txt, n, unnest(list_filter(json_extract(txt, '$.displays[*]'), lambda x: json_type(x) <> 'NULL')) AS el
  FROM ({long_leaves}) l
  WHERE status = 'ok' AND has_page AND json_type(txt, '$.displays') = 'ARRAY')
SELECT json_extract_string(txt, '$.common.mid') AS mid, json_extract_string(txt, '$.common.uid') AS user_id,
       json_extract_string(txt, '$.common.ar') AS province_id, json_extract_string(txt, '$.common.ch') AS channel,
       json_extract_string(txt, '$.common.is_new') AS is_new, json_extract_string(txt, '$.common.md') AS model,
       json_extract_string(txt, '$.common.os') AS operate_system, json_extract_string(txt, '$.common.vc') AS version_code,
       json_extract_string(txt, '$.common.ba') AS brand,
       json_extract_string(txt, '$.page.page_id') AS page_id, json_extract_string(txt, '$.page.last_page_id') AS last_page_id,
       json_extract_string(txt, '$.page.item') AS page_item, json_extract_string(txt, '$.page.item_type') AS page_item_type,
       n[2] AS during_time, json_extract_string(txt, '$.page.source_type') AS sourceType,
       json_extract_string(el, '$.display_type') AS display_type, json_extract_string(el, '$.item') AS display_item,
       json_extract_string(el, '$.item_type') AS display_item_type, json_extract_string(el, '$.order') AS display_order,
       json_extract_string(el, '$.pos_id') AS display_pos_id, n[1] AS ts
FROM d
