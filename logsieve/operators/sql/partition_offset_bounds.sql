-- Offset bounds, message and repeat counts, and time range per topic partition.
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS messages, count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ods_base_log
GROUP BY topic, "partition"
