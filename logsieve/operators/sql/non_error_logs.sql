-- Messages without an err object that carry a common object.
SELECT "partition", "offset", status
FROM ({message_status}) s
WHERE status IN ('ok', 'unrouted')
