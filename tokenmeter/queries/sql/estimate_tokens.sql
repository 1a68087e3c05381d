SELECT request_id, requester, request_time,
       coalesce(input_token_count, (length(prompt_text) + 1) // 4) AS input_tokens,
       coalesce(output_token_count, (length(response_text) + 1) // 4) AS output_tokens,
       input_token_count IS NULL AND prompt_text IS NOT NULL AS input_estimated,
       output_token_count IS NULL AND response_text IS NOT NULL AS output_estimated
FROM serving_usage
