SELECT *
FROM {budgets_in_force}
WHERE email IN (SELECT email FROM identities)
