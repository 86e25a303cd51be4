-- The nine leaves of common as text, for every JSON object whose common is an object.
SELECT "partition", "offset",
       json_extract_string(txt, '$.common.ar') AS ar, json_extract_string(txt, '$.common.uid') AS uid,
       json_extract_string(txt, '$.common.os') AS os, json_extract_string(txt, '$.common.ch') AS ch,
       json_extract_string(txt, '$.common.is_new') AS is_new, json_extract_string(txt, '$.common.md') AS md,
       json_extract_string(txt, '$.common.mid') AS mid, json_extract_string(txt, '$.common.vc') AS vc,
       json_extract_string(txt, '$.common.ba') AS ba
FROM ({whole_objects}) w
WHERE json_type(txt, '$.common') = 'OBJECT'
