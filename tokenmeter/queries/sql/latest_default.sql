SELECT *
FROM default_budgets
ORDER BY id DESC
LIMIT 1
