SELECT id, entity_type, entity_id, COLUMNS('.*_dollar_limit'),
       CASE WHEN daily_dollar_limit IS NULL AND weekly_dollar_limit IS NULL
                 AND monthly_dollar_limit IS NULL THEN 'Unlimited'
            WHEN is_custom THEN 'Custom'
            ELSE 'Default'
       END AS label
FROM budget_configs
