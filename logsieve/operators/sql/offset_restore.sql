-- Position of group ODS_BASE_LOG_AUDIT on topic ODS_BASE_LOG per partition.
SELECT topic, group_id, "partition", arg_max(until_offset, run_seq * 1000000000 + batch_id) AS "offset"
FROM offset_ledger
WHERE topic = 'ODS_BASE_LOG' AND group_id = 'ODS_BASE_LOG_AUDIT'
GROUP BY topic, group_id, "partition"
