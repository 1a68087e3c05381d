WITH reported AS (
    SELECT user_email, point_date AS usage_date, increase AS telemetry_tokens
    FROM {counter_increments}
    WHERE name = 'agent.token.usage'
), metered AS (
    SELECT requester AS user_email, usage_date,
           sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))::BIGINT AS gateway_tokens
    FROM {dated_usage}
    GROUP BY ALL
), spans AS (
    SELECT user_email, min(usage_date) AS first_date, max(usage_date) AS last_date
    FROM reported
    GROUP BY user_email
)
SELECT user_email, usage_date, telemetry_tokens, gateway_tokens,
       CASE WHEN gateway_tokens IS NULL THEN 'telemetry_only'
            WHEN telemetry_tokens IS NULL THEN 'gateway_only'
            WHEN 100 * abs(telemetry_tokens - gateway_tokens) <= gateway_tokens THEN 'match'
            ELSE 'differs'
       END AS status
FROM reported
FULL JOIN metered USING (user_email, usage_date)
JOIN spans USING (user_email)
WHERE usage_date BETWEEN first_date AND last_date
