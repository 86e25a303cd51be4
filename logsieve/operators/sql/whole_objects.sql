-- Messages whose text is one complete JSON object.
SELECT "partition", "offset", txt
FROM ({message_status}) m
WHERE CASE WHEN txt IS NULL THEN false WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END
