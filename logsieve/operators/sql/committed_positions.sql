-- Position of every topic, group and partition: until_offset of the last commit.
SELECT topic, group_id, "partition", arg_max(until_offset, run_seq * 1000000000 + batch_id) AS "offset"
FROM offset_ledger
GROUP BY topic, group_id, "partition"
