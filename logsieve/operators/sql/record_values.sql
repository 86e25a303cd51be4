-- Every message body as text; the key is not read.
SELECT "partition", "offset", decode(value) AS value
FROM ods_base_log
