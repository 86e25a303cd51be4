-- Messages each group reads on restart: every row at or after its partition's start.
SELECT s.group_id, m."partition", m."offset", m."timestamp"
FROM ods_base_log m
JOIN ({start_positions}) s ON s.topic = m.topic AND s."partition" = m."partition"
WHERE m."offset" >= s.start_offset
