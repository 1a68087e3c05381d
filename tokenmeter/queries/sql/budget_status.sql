SELECT email, COLUMNS('.*_dollar_limit'), COLUMNS('dollar_cost_.*')
FROM {effective_budgets}
LEFT JOIN usage_snapshots ON user_id = email
