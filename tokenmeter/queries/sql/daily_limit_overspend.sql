WITH requests AS (
    SELECT * FROM {rated_usage} WHERE requester IS NOT NULL AND event_time IS NOT NULL
), itemized AS (
    SELECT requester, usage_date, moment, count(*) AS requests,
           coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0) AS cost
    FROM (SELECT DISTINCT requester, usage_date, event_time AS moment FROM requests)
    JOIN requests USING (requester, usage_date)
    WHERE event_time <= moment
    GROUP BY requester, usage_date, moment, endpoint_name
), running AS (
    SELECT requester, usage_date, daily_dollar_limit AS dollar_limit, moment,
           sum(requests) AS so_far, sum(cost) AS spent,
           daily_dollar_limit = 0 OR sum(cost) > daily_dollar_limit AS is_over
    FROM itemized JOIN {budgets_in_force} ON email = requester
    GROUP BY requester, usage_date, daily_dollar_limit, moment
)
SELECT requester, usage_date, dollar_limit, min(moment) FILTER (is_over) AS crossed_at,
       (arg_min(spent, moment) FILTER (is_over))::DECIMAL(18,2) AS cost_at_crossing,
       (max(so_far) - min(so_far) FILTER (is_over))::BIGINT AS later_requests,
       (arg_max(spent, moment) - cost_at_crossing)::DECIMAL(18,2) AS later_cost
FROM running
GROUP BY requester, usage_date, dollar_limit
HAVING bool_or(is_over)
