-- Distinct rows of the subscriber extracts with the number of identical copies of each.
SELECT *, count(*) AS copies FROM subscriber_extracts GROUP BY ALL
