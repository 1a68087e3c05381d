SELECT requester FROM {distinct_users}
EXCEPT
SELECT entity_id FROM budget_configs WHERE entity_type = 'user'
