SELECT *
FROM budget_warnings
WHERE is_active AND expires_at <= {as_of}
