-- The columns of usage_segments that are not learned.
SELECT requester, count(*) AS request_count, count(DISTINCT usage_date) AS active_days,
       avg(greatest(input_tokens, 0)) AS mean_input, avg(greatest(output_tokens, 0)) AS mean_output
FROM {recent_usage}
WHERE requester <> ''
GROUP BY requester
