WITH changes AS (
    SELECT *, if(action = 'save_budget', details, NULL) AS saved
    FROM {readable_audit}
    WHERE user_id IS NOT NULL AND action IN ('save_budget', 'auto_assign_budget', 'delete_budget')
)
SELECT id AS audit_id, user_id, (row_number() OVER versions)::INT AS version_number,
       CASE action WHEN 'save_budget' THEN 'custom'
                   WHEN 'delete_budget' THEN 'deleted'
                   ELSE 'default'
       END AS budget_state,
       created_at AS valid_from, lead(created_at) OVER versions AS valid_to,
       TRY_CAST(saved ->> 'daily' AS DECIMAL(18,2)) AS daily_dollar_limit,
       TRY_CAST(saved ->> 'weekly' AS DECIMAL(18,2)) AS weekly_dollar_limit,
       TRY_CAST(saved ->> 'monthly' AS DECIMAL(18,2)) AS monthly_dollar_limit
FROM changes
WINDOW versions AS (PARTITION BY user_id ORDER BY created_at, id)
