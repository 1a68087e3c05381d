-- The columns of spend_forecast that are not learned.
SELECT requester,
       sum(if(days BETWEEN -7 AND -1, dollar_cost, 0))::DECIMAL(18,2) AS last_week_cost,
       sum(if(days BETWEEN 0 AND 6, dollar_cost, 0))::DECIMAL(18,2) AS actual_cost
FROM (SELECT *, usage_date - DATE '2024-01-15' AS days FROM {daily_costs})
GROUP BY requester
HAVING bool_or(days BETWEEN -28 AND -1)
