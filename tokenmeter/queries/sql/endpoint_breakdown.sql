SELECT *,
       (row_number() OVER (ORDER BY total_tokens DESC NULLS LAST, endpoint_name NULLS LAST))::INT
           AS position
FROM (
    SELECT endpoint_name, sum(total_tokens)::BIGINT AS total_tokens, count(*) AS request_count
    FROM {recent_usage}
    WHERE usage_date >= DATE '2024-01-01'
    GROUP BY endpoint_name
)
