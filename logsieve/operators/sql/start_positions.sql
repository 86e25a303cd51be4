-- Where each consumer group starts on restart, per partition of its topic.
WITH bounds AS (
  SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS end_offset
  FROM ods_base_log GROUP BY topic, "partition"),
restored AS (
  SELECT topic, group_id, "partition", arg_max(until_offset, run_seq * 1000000000 + batch_id) AS pos
  FROM offset_ledger GROUP BY topic, group_id, "partition"),
active AS (SELECT DISTINCT topic, group_id FROM offset_ledger)
SELECT g.group_id, g.topic, b."partition", b.earliest_offset, b.end_offset,
       CASE WHEN a.group_id IS NOT NULL THEN coalesce(r.pos, b.earliest_offset)
            WHEN lower(g.auto_offset_reset) = 'latest' THEN b.end_offset
            ELSE b.earliest_offset END AS start_offset
FROM consumer_groups g
JOIN bounds b ON b.topic = g.topic
LEFT JOIN active a ON a.topic = g.topic AND a.group_id = g.group_id
LEFT JOIN restored r ON r.topic = g.topic AND r.group_id = g.group_id AND r."partition" = b."partition"
