-- Every row of the subscriber extracts as stored.
SELECT * FROM subscriber_extracts
