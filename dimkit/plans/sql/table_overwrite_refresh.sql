-- The plan table after a full refresh from the 2025-03-01 extract: that extract exactly.
SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-03-01'
