-- Messages with an err object, forwarded as their text.
SELECT 'DWD_ERROR_LOG_TOPIC' AS topic, txt AS value, "partition" AS src_partition, "offset" AS src_offset
FROM ({message_status}) s
WHERE status = 'error'
