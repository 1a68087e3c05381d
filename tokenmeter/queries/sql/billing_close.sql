WITH closes AS (
    SELECT unnest(generate_series(DATE '2023-11-01', DATE '2024-03-01', INTERVAL 1 MONTH))::DATE
        AS closed_on
), itemized AS (
    SELECT closed_on, requester, date_trunc('month', usage_date)::DATE AS month_start,
           count(*) AS requests, coalesce(sum(total_tokens), 0) AS tokens,
           coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0) AS cost
    FROM closes JOIN {rated_usage}
      ON usage_date < closed_on AND (ingested_at AT TIME ZONE 'UTC') < closed_on
    GROUP BY closed_on, requester, month_start, endpoint_name
)
SELECT closed_on, requester, month_start,
       if(month_start + INTERVAL 1 MONTH = closed_on, 'statement', 'adjustment') AS entry_type,
       (sum(requests) - lag(sum(requests), 1, 0) OVER closing)::BIGINT AS request_count,
       (sum(tokens) - lag(sum(tokens), 1, 0) OVER closing)::BIGINT AS total_tokens,
       (sum(cost) - lag(sum(cost), 1, 0) OVER closing)::DECIMAL(18,2) AS dollar_cost
FROM itemized
GROUP BY closed_on, requester, month_start
WINDOW closing AS (PARTITION BY requester, month_start ORDER BY closed_on)
QUALIFY request_count > 0
