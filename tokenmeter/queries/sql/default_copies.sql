-- The budgets that the user sync adds.
SELECT 'user' AS entity_type, requester AS entity_id, COLUMNS('.*_dollar_limit'),
       false AS is_custom, {as_of} AS created_at, {as_of} AS updated_at
FROM {unbudgeted_users}, {latest_default}
WHERE coalesce(daily_dollar_limit, weekly_dollar_limit, monthly_dollar_limit) IS NOT NULL
