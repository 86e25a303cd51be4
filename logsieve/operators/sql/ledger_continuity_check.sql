-- Commits that do not start where the previous commit of the same group and partition ended.
WITH d AS (SELECT DISTINCT * FROM offset_ledger),
p AS (SELECT *, lag(until_offset) OVER (PARTITION BY topic, group_id, "partition"
                                        ORDER BY run_seq, batch_id) AS prev_until
      FROM d)
SELECT topic, group_id, "partition", run_seq, batch_id, from_offset, prev_until,
       CASE WHEN from_offset > prev_until THEN 'gap' ELSE 'overlap' END AS kind
FROM p
WHERE prev_until IS NOT NULL AND from_offset <> prev_until
