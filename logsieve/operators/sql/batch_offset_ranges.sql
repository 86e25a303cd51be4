-- Half-open offset range and distinct message count per topic partition.
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS messages
FROM ods_base_log
GROUP BY topic, "partition"
