-- 2025-01-01 extract rows whose tracked values differ (both sides non-NULL) from an open version.
SELECT s.* FROM subscriber_extracts s
JOIN subscriber_history h ON h.subscriber_id = s.subscriber_id AND h.active_flag = 1
WHERE s.extract_date = DATE '2025-01-01' AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)
