SELECT (row_number() OVER (ORDER BY sum(total_tokens) DESC NULLS LAST, requester NULLS LAST))::INT
           AS position,
       requester, sum(total_tokens)::BIGINT AS total_tokens, count(*) AS request_count
FROM {recent_usage}
WHERE usage_date >= DATE '2024-01-01'
GROUP BY requester
QUALIFY position <= 10
