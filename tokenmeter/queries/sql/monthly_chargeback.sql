WITH itemized AS (
    SELECT requester, date_trunc('month', usage_date)::DATE AS month_start, count(*) AS requests,
           sum(total_tokens) AS tokens,
           coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0) AS cost
    FROM {rated_usage}
    WHERE event_time IS NOT NULL
    GROUP BY requester, month_start, endpoint_name
), statements AS (
    SELECT requester, month_start, sum(requests)::BIGINT AS request_count,
           sum(tokens)::BIGINT AS total_tokens, sum(cost)::DECIMAL(18,2) AS dollar_cost
    FROM itemized
    GROUP BY ALL
)
SELECT s.*, (s.dollar_cost - coalesce(earlier.dollar_cost, 0))::DECIMAL(18,2) AS cost_change
FROM statements s
LEFT JOIN statements earlier
       ON earlier.requester IS NOT DISTINCT FROM s.requester
      AND earlier.month_start + INTERVAL 1 MONTH = s.month_start
