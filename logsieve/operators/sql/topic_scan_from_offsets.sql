-- Rows of topic ODS_BASE_LOG from offset 100 in even partitions, all rows in odd ones.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM ods_base_log
WHERE topic = 'ODS_BASE_LOG' AND ("partition" % 2 = 1 OR "offset" >= 100)
