-- Empty-range commits that move ODS_BASE_LOG_GROUP to 2026-03-05 12:00 UTC.
SELECT topic, 'ODS_BASE_LOG_GROUP' AS group_id, "partition", "offset" AS from_offset, "offset" AS until_offset,
       (SELECT coalesce(max(run_seq) + 1, 1) FROM offset_ledger WHERE group_id = 'ODS_BASE_LOG_GROUP') AS run_seq,
       0 AS batch_id
FROM ({offsets_for_timestamp}) t
WHERE topic = 'ODS_BASE_LOG'
