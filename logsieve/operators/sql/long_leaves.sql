-- Long leaves of every log without an err object that carries common: 0 when missing or not a
-- number, numbers truncated toward zero, decimal text read by its integer part, 0 outside the long
-- range.  n holds ts, page.during_time, start.loading_time, start.open_ad_ms and
-- start.open_ad_skip_ms, then the ts of each non-null element of actions (listed in acts).
WITH l AS (
  SELECT "partition", "offset", status, txt,
         json_type(txt, '$.page') = 'OBJECT' AS has_page, json_type(txt, '$.start') = 'OBJECT' AS has_start,
         CASE WHEN json_type(txt, '$.actions') = 'ARRAY'
              THEN list_filter(json_extract(txt, '$.actions[*]'), lambda x: json_type(x) <> 'NULL')
              ELSE CAST([] AS JSON[]) END AS acts
  FROM ({message_status}) m
  WHERE status IN ('ok', 'unrouted'))
SELECT "partition", "offset", status, txt, has_page, has_start, acts,
       list_transform(
         list_concat([json_extract(txt, '$.ts'), json_extract(txt, '$.page.during_time'),
                      json_extract(txt, '$.start.loading_time'), json_extract(txt, '$.start.open_ad_ms'),
                      json_extract(txt, '$.start.open_ad_skip_ms')],
                     list_transform(acts, lambda a: json_extract(a, '$.ts'))),
         lambda v: CASE json_type(v)
           WHEN 'BIGINT' THEN CAST(v AS BIGINT)
           WHEN 'UBIGINT' THEN coalesce(TRY_CAST(v AS BIGINT), 0)
           WHEN 'DOUBLE' THEN CASE WHEN abs(CAST(v AS DOUBLE)) < 9.2233720368547e18
                                   THEN CAST(trunc(CAST(v AS DOUBLE)) AS BIGINT) ELSE 0 END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(v, '$'), '[+-]?[0-9]+([.][0-9]+)?')
                                    THEN coalesce(TRY_CAST(regexp_extract(json_extract_string(v, '$'), '^([+-]?[0-9]+)', 1)
                                                           AS BIGINT), 0)
                                    ELSE 0 END
           ELSE 0 END) AS n
FROM l
