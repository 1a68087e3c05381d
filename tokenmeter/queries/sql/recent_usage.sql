-- The requests of the lookback.
SELECT *
FROM {dated_usage}
WHERE usage_date >= DATE '2023-12-26' AND event_time <= {as_of}
