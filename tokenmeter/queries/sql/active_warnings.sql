SELECT * EXCLUDE (is_active), expires_at <= {as_of} AS expired
FROM budget_warnings
WHERE is_active
