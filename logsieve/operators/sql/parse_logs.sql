-- Routing status and text of every message.
SELECT "partition", "offset", status, txt AS text
FROM ({message_status}) m
