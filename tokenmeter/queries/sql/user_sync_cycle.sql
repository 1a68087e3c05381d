SELECT * EXCLUDE (id) FROM budget_configs
UNION ALL BY NAME
SELECT * FROM {default_copies}
