WITH windows AS (
    SELECT *, to_timestamp(900 * (epoch_us(event_time) // 900000000 - unnest(range(4))))
                  AS window_start
    FROM {recent_usage}
)
SELECT window_start, endpoint_name, count(*) AS request_count,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens, max(total_tokens) AS max_tokens
FROM windows
GROUP BY window_start, endpoint_name
