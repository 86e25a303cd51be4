-- Maximal runs of missing offsets inside each partition's offset range.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM ods_base_log),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM d)
SELECT topic, "partition", "offset" + 1 AS gap_from, nxt AS gap_until, nxt - "offset" - 1 AS missing
FROM n
WHERE nxt > "offset" + 1
