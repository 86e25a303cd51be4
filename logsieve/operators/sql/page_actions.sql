-- One flat row per non-null actions element of a valid log with a page, stamped with the log's time.
SELECT * EXCLUDE (action_ts)
FROM ({page_actions_with_action_ts}) a
