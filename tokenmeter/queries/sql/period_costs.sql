-- What each requester spent in each day, week and month with requests.
SELECT requester, period, period_start, sum(cost)::DECIMAL(18,2) AS dollar_cost
FROM (
    SELECT requester, period, date_trunc(unit, usage_date)::DATE AS period_start, endpoint_name,
           coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0) AS cost
    FROM {rated_usage}, {periods}
    WHERE requester IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
