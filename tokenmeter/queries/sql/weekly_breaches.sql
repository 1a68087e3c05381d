-- The columns of budget_breach_risk that are not learned.
SELECT requester, weekly_dollar_limit AS dollar_limit, actual_cost > dollar_limit AS breached
FROM {weeks_around_cutoff} JOIN {budgets_in_force} ON email = requester
WHERE weekly_dollar_limit > 0
