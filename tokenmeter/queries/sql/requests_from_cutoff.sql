-- The columns of output_token_imputation that are not learned.
SELECT request_id, requester, endpoint_name, event_time, output_tokens
FROM {dated_usage}
WHERE usage_date >= DATE '2024-01-15'
