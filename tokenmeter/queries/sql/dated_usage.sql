-- The requests that have a time, with its UTC date.
SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS usage_date
FROM gateway_usage
WHERE event_time IS NOT NULL
