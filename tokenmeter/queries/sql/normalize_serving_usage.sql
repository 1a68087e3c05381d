SELECT * EXCLUDE (ingested_at), 'gateway' AS source FROM gateway_usage
UNION ALL BY NAME
SELECT request_id, requester, request_time AS event_time, input_token_count AS input_tokens,
       output_token_count AS output_tokens, input_token_count + output_token_count AS total_tokens,
       'serving' AS source
FROM serving_usage
ANTI JOIN gateway_usage USING (request_id)
