WITH days AS {daily_usage}
SELECT user_email, usage_date,
       (row_number() OVER (own ORDER BY usage_date DESC))::INT AS day_position,
       input_tokens, output_tokens, total_tokens, request_count,
       coalesce(sum(total_tokens) OVER own, 0)::BIGINT AS total_tokens_30d,
       floor(total_tokens_30d / count(*) OVER own)::BIGINT AS daily_average
FROM days
WINDOW own AS (PARTITION BY user_email)
UNION ALL BY NAME
SELECT email AS user_email, 0 AS total_tokens_30d, 0 AS daily_average
FROM identities
WHERE email NOT IN (SELECT days.user_email FROM days)
