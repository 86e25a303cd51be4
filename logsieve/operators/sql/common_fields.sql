-- The nine common leaves under their output names, as text, and the log time as a long, for every
-- log without an err object that carries common.
SELECT "partition", "offset",
       json_extract_string(txt, '$.common.mid') AS mid, json_extract_string(txt, '$.common.uid') AS user_id,
       json_extract_string(txt, '$.common.ar') AS province_id, json_extract_string(txt, '$.common.ch') AS channel,
       json_extract_string(txt, '$.common.is_new') AS is_new, json_extract_string(txt, '$.common.md') AS model,
       json_extract_string(txt, '$.common.ba') AS brand, json_extract_string(txt, '$.common.os') AS operate_system,
       json_extract_string(txt, '$.common.vc') AS version_code, n[1] AS ts
FROM ({long_leaves}) l
