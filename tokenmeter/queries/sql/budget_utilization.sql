WITH periods AS (
    SELECT email, unnest(['daily', 'weekly', 'monthly']) AS period,
           unnest([dollar_cost_1d, dollar_cost_7d, dollar_cost_30d]) AS dollar_usage,
           unnest([daily_dollar_limit, weekly_dollar_limit, monthly_dollar_limit]) AS dollar_limit
    FROM {budget_status}
)
SELECT *, (dollar_usage * 10000)::DOUBLE / nullif(dollar_limit * 100, 0)::DOUBLE AS percent_used,
       CASE WHEN dollar_usage + dollar_limit IS NOT NULL THEN least(percent_used, 100) END
           AS percent_capped,
       CASE WHEN dollar_limit IS NULL THEN 'No Limit'
            WHEN percent_capped = 100 THEN 'Over Budget'
            WHEN percent_capped >= 75 THEN 'Warning'
            ELSE 'On Track'
       END AS status
FROM periods
