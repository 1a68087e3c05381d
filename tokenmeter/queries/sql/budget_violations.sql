WITH periods AS (
    SELECT requester, unnest([1, 2, 3]) AS place,
           unnest(['daily_limit', 'weekly_limit', 'monthly_limit']) AS reason,
           unnest([dollar_cost_1d, dollar_cost_7d, dollar_cost_30d]) AS dollar_usage,
           unnest([daily_dollar_limit, weekly_dollar_limit, monthly_dollar_limit]) AS dollar_limit
    FROM {user_costs} JOIN {budgets_in_force} ON email = requester
)
SELECT * EXCLUDE (place),
       (row_number() OVER (PARTITION BY requester ORDER BY place))::INT AS position
FROM periods
WHERE dollar_limit = 0 OR dollar_limit < dollar_usage
