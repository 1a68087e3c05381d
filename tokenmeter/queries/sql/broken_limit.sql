-- The first broken limit of the enclosing row, from its three costs and three limits.
SELECT CASE
    WHEN daily_dollar_limit = 0 OR daily_dollar_limit < coalesce(dollar_cost_1d, 0)
        THEN 'daily_limit'
    WHEN weekly_dollar_limit = 0 OR weekly_dollar_limit < coalesce(dollar_cost_7d, 0)
        THEN 'weekly_limit'
    WHEN monthly_dollar_limit = 0 OR monthly_dollar_limit < coalesce(dollar_cost_30d, 0)
        THEN 'monthly_limit'
END
