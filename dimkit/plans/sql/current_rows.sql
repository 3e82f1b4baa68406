-- Open versions of the stored subscriber history.
SELECT * FROM subscriber_history WHERE active_flag = 1
