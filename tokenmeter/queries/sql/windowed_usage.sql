SELECT requester, endpoint_name,
       sum(if(today, input_tokens, 0))::BIGINT AS input_tokens_1d,
       sum(if(this_week, input_tokens, 0))::BIGINT AS input_tokens_7d,
       sum(input_tokens)::BIGINT AS input_tokens_30d,
       sum(if(today, output_tokens, 0))::BIGINT AS output_tokens_1d,
       sum(if(this_week, output_tokens, 0))::BIGINT AS output_tokens_7d,
       sum(output_tokens)::BIGINT AS output_tokens_30d,
       sum(if(today, total_tokens, 0))::BIGINT AS total_tokens_1d,
       sum(if(this_week, total_tokens, 0))::BIGINT AS total_tokens_7d,
       sum(total_tokens)::BIGINT AS total_tokens_30d,
       count(*) FILTER (today) AS request_count_1d,
       count(*) FILTER (this_week) AS request_count_7d,
       count(*) AS request_count_30d
FROM (
    SELECT *, usage_date = DATE '2024-01-25' AS today, usage_date >= DATE '2024-01-22' AS this_week
    FROM {recent_usage}
)
GROUP BY requester, endpoint_name
