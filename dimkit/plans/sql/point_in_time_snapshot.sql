-- Every stored subscriber version valid on 2024-11-15 (half-open intervals).
SELECT * FROM subscriber_history
WHERE effective_start_date <= DATE '2024-11-15' AND DATE '2024-11-15' < effective_end_date
