SELECT * EXCLUDE (reason), reason IS NULL AS allowed, reason
FROM (
    SELECT s.* EXCLUDE (updated_at), {broken_limit} AS reason
    FROM {usage_snapshot_refresh} s
    LEFT JOIN {budgets_in_force} ON email = user_id
)
