-- Billing accounts holding at least 1% of all subscriber extract rows, with their row counts.
SELECT account_id, count(*)::DOUBLE AS est_rows FROM subscriber_extracts GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM subscriber_extracts)
