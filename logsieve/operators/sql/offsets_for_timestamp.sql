-- First offset at or after 2026-03-05 12:00 UTC per partition, else the end offset.
SELECT topic, "partition",
       coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 12:00:00+00'),
                max("offset") + 1) AS "offset"
FROM ods_base_log
GROUP BY topic, "partition"
