WITH given AS (
    SELECT DISTINCT entity_id AS email FROM change_requests
    WHERE operation = 'save_budget' AND entity_id IS NOT NULL
), budgets AS (
    SELECT entity_id AS email, entity_type, COLUMNS('.*_dollar_limit')
    FROM budget_configs WHERE entity_type = 'user'
    UNION ALL
    SELECT email, 'default', COLUMNS('.*_dollar_limit') FROM given, {latest_default}
    WHERE email NOT IN (SELECT entity_id FROM budget_configs WHERE entity_type = 'user')
), activity AS (
    SELECT email, count(DISTINCT usage_date) AS active_days,
           coalesce(sum(total_tokens), 0)::BIGINT AS tokens
    FROM given LEFT JOIN {recent_usage} ON requester = email
    GROUP BY email
)
SELECT email, entity_type, COLUMNS('.*_dollar_limit'), COLUMNS('dollar_cost_.*'), active_days,
       tokens AS total_tokens_30d, floor(tokens / greatest(active_days, 1))::BIGINT AS daily_average,
       (
           SELECT coalesce(string_agg(reason, ',' ORDER BY reason), '') FROM budget_warnings
           WHERE is_active AND user_id = email
       ) AS warning_reasons
FROM activity
LEFT JOIN budgets USING (email)
LEFT JOIN usage_snapshots ON user_id = email
