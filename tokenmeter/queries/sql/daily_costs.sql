SELECT requester, usage_date, sum(cost)::DECIMAL(18,2) AS dollar_cost
FROM (
    SELECT requester, usage_date,
           coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0) AS cost
    FROM {rated_usage}
    WHERE requester IS NOT NULL AND event_time IS NOT NULL
    GROUP BY requester, usage_date, endpoint_name
)
GROUP BY ALL
