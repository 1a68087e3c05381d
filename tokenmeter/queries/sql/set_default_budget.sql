WITH latest AS (
    SELECT * FROM change_requests WHERE operation = 'save_default_budget' ORDER BY seq DESC LIMIT 1
)
SELECT * FROM budget_configs WHERE is_custom OR NOT EXISTS (FROM latest)
UNION ALL
SELECT id, entity_type, b.entity_id, latest.daily_dollar_limit, latest.weekly_dollar_limit,
       latest.monthly_dollar_limit, is_custom, created_at, received_at, created_by
FROM budget_configs b, latest
WHERE NOT is_custom
