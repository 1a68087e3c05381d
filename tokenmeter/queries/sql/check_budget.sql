WITH checked AS (
    SELECT *, {broken_limit} AS reason
    FROM {effective_budgets} JOIN usage_snapshots ON user_id = email
), shown AS (
    SELECT *,
           CASE WHEN reason IS NOT NULL THEN replace(reason, '_limit', '')
                WHEN monthly_dollar_limit IS NOT NULL THEN 'monthly'
                WHEN weekly_dollar_limit IS NOT NULL THEN 'weekly'
                WHEN daily_dollar_limit IS NOT NULL THEN 'daily'
                ELSE 'monthly'
           END AS period
    FROM checked
)
SELECT email, reason IS NULL AS allowed, reason,
       CASE period WHEN 'daily' THEN coalesce(dollar_cost_1d, 0)
                   WHEN 'weekly' THEN coalesce(dollar_cost_7d, 0)
                   WHEN 'monthly' THEN coalesce(dollar_cost_30d, 0)
       END AS dollar_usage,
       CASE period WHEN 'daily' THEN daily_dollar_limit
                   WHEN 'weekly' THEN weekly_dollar_limit
                   WHEN 'monthly' THEN coalesce(monthly_dollar_limit, 0)
       END AS dollar_limit,
       period
FROM identities
LEFT JOIN shown USING (email)
