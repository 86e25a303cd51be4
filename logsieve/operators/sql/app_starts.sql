-- One flat row per valid log with a start: common block, entry and splash-ad timings, log time.
SELECT json_extract_string(txt, '$.common.mid') AS mid, json_extract_string(txt, '$.common.uid') AS user_id,
       json_extract_string(txt, '$.common.ar') AS province_id, json_extract_string(txt, '$.common.ch') AS channel,
       json_extract_string(txt, '$.common.is_new') AS is_new, json_extract_string(txt, '$.common.md') AS model,
       json_extract_string(txt, '$.common.ba') AS brand, json_extract_string(txt, '$.common.os') AS operate_system,
       json_extract_string(txt, '$.common.vc') AS version_code,
       json_extract_string(txt, '$.start.entry') AS entry, json_extract_string(txt, '$.start.open_ad_id') AS open_ad_id,
       n[3] AS loading_time_ms, n[4] AS open_ad_ms, n[5] AS open_ad_skip_ms, n[1] AS ts
FROM ({long_leaves}) l
WHERE status = 'ok' AND has_start
