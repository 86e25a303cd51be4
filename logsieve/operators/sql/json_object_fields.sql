-- Whether each message is a JSON object whose common, page, start and err are objects.
WITH s AS (
  SELECT "partition", "offset", txt,
         CASE WHEN txt IS NULL THEN false WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS whole
  FROM ({message_status}) m)
SELECT "partition", "offset",
       CASE WHEN whole THEN coalesce(json_type(txt, '$.common') = 'OBJECT', false) ELSE false END AS has_common,
       CASE WHEN whole THEN coalesce(json_type(txt, '$.page') = 'OBJECT', false) ELSE false END AS has_page,
       CASE WHEN whole THEN coalesce(json_type(txt, '$.start') = 'OBJECT', false) ELSE false END AS has_start,
       CASE WHEN whole THEN coalesce(json_type(txt, '$.err') = 'OBJECT', false) ELSE false END AS has_err
FROM s
