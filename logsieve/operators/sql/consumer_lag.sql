-- Distinct offsets at or after each group's position, per group and partition.
SELECT s.group_id, s."partition", s.start_offset AS position, s.end_offset,
       (SELECT count(DISTINCT m."offset") FROM ods_base_log m
        WHERE m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.start_offset) AS lag
FROM ({start_positions}) s
