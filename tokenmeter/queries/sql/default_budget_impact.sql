WITH followers AS (
    SELECT * FROM {user_costs}
    WHERE requester IS NOT NULL AND requester NOT IN (
        SELECT entity_id FROM budget_configs WHERE entity_type = 'user' AND is_custom
    )
), tried AS (
    SELECT id, requester, {broken_limit} AS reason FROM default_budgets, followers
)
SELECT id AS default_id, count(requester) AS follower_count,
       count(requester) FILTER (reason = 'daily_limit') AS denied_daily,
       count(requester) FILTER (reason = 'weekly_limit') AS denied_weekly,
       count(requester) FILTER (reason = 'monthly_limit') AS denied_monthly,
       count(requester) FILTER (reason IS NULL) AS allowed_count
FROM default_budgets
LEFT JOIN tried USING (id)
GROUP BY id
