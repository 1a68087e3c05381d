-- Every request with its unrounded dollars. A group of one endpoint costs
-- coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0).
SELECT gateway_usage.*,
       (event_time AT TIME ZONE 'UTC')::DATE AS usage_date,
       0.07 * input_tokens::DECIMAL(20,0) * dbu_per_input_token AS input_dollars,
       0.07 * output_tokens::DECIMAL(20,0) * dbu_per_output_token AS output_dollars
FROM gateway_usage
LEFT JOIN endpoint_prices USING (endpoint_name)
