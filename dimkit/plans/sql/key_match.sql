-- Each 2025-01-01 extract row paired with every stored version of its subscriber.
SELECT s.subscriber_id, h.effective_start_date, h.effective_end_date, h.active_flag,
       h.plan_id AS target_plan_id, s.plan_id AS source_plan_id
FROM subscriber_extracts s JOIN subscriber_history h ON h.subscriber_id = s.subscriber_id
WHERE s.extract_date = DATE '2025-01-01'
