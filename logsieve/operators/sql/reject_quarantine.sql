-- Messages that cannot be routed, with the status as the reason.
SELECT "partition" AS src_partition, "offset" AS src_offset, status AS reject_reason, txt AS value
FROM ({message_status}) m
WHERE status IN ('empty', 'malformed', 'missing_common', 'unrouted')
