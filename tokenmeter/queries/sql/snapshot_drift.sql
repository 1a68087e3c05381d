WITH budgets AS {budgets_in_force}, stored AS (
    SELECT user_id, dollar_cost_30d AS stored_cost_30d, {broken_limit} AS stored_reason
    FROM usage_snapshots LEFT JOIN budgets ON email = user_id
), fresh AS (
    SELECT requester AS user_id, dollar_cost_30d AS fresh_cost_30d, {broken_limit} AS fresh_reason
    FROM {user_costs} LEFT JOIN budgets ON email = requester
    WHERE requester IS NOT NULL
)
SELECT user_id, stored_cost_30d, fresh_cost_30d, stored_reason, fresh_reason,
       CASE WHEN (stored_reason IS NULL) = (fresh_reason IS NULL) THEN 'agrees'
            WHEN fresh_reason IS NULL THEN 'wrongly_blocked'
            ELSE 'wrongly_allowed'
       END AS verdict
FROM stored
FULL JOIN fresh USING (user_id)
