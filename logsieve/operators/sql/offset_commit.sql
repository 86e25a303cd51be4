-- Commit rows of one batch for ODS_BASE_LOG_GROUP: its restart rows, per partition.
SELECT m.topic, s.group_id, m."partition", min(s.start_offset) AS from_offset, max(m."offset") + 1 AS until_offset,
       (SELECT coalesce(max(run_seq) + 1, 1) FROM offset_ledger WHERE group_id = 'ODS_BASE_LOG_GROUP') AS run_seq,
       0 AS batch_id
FROM ods_base_log m
JOIN ({start_positions}) s ON s.topic = m.topic AND s."partition" = m."partition"
WHERE s.group_id = 'ODS_BASE_LOG_GROUP' AND m."offset" >= s.start_offset
GROUP BY m.topic, s.group_id, m."partition"
