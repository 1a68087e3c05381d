SELECT requester AS user_id, reason, dollar_usage, dollar_limit, {as_of} AS enforced_at,
       CASE reason WHEN 'daily_limit' THEN TIMESTAMPTZ '2024-01-26 00:00:00+00'
                   WHEN 'weekly_limit' THEN TIMESTAMPTZ '2024-01-29 00:00:00+00'
                   ELSE TIMESTAMPTZ '2024-02-01 00:00:00+00'
       END AS expires_at
FROM {budget_violations}
WHERE position = 1 AND requester NOT IN (SELECT w.user_id FROM budget_warnings w WHERE is_active)
