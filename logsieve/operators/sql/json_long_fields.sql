-- Log time and the four durations of each valid log as longs; the page and start ones are null
-- when their object is absent.
SELECT "partition", "offset", n[1] AS ts,
       CASE WHEN has_page THEN n[2] END AS during_time,
       CASE WHEN has_start THEN n[3] END AS loading_time,
       CASE WHEN has_start THEN n[4] END AS open_ad_ms,
       CASE WHEN has_start THEN n[5] END AS open_ad_skip_ms
FROM ({long_leaves}) l
WHERE status = 'ok'
