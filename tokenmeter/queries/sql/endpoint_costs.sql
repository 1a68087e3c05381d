SELECT w.*,
       coalesce(round(0.07 * (input_tokens_1d * i + output_tokens_1d * o), 2), 0)::DECIMAL(18,2)
           AS dollar_cost_1d,
       coalesce(round(0.07 * (input_tokens_7d * i + output_tokens_7d * o), 2), 0)::DECIMAL(18,2)
           AS dollar_cost_7d,
       coalesce(round(0.07 * (input_tokens_30d * i + output_tokens_30d * o), 2), 0)::DECIMAL(18,2)
           AS dollar_cost_30d
FROM {windowed_usage} w
LEFT JOIN endpoint_prices p(endpoint_name, i, o) USING (endpoint_name)
