-- Messages per partition and routing status.
SELECT "partition", status, count(*) AS records
FROM ({message_status}) s
GROUP BY "partition", status
