SELECT *
FROM budget_configs
ANTI JOIN change_requests ON operation = 'delete_budget' AND budget_id = id
