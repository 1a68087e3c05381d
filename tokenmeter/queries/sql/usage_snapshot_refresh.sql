WITH fresh AS (SELECT * FROM {user_costs} WHERE requester IS NOT NULL)
SELECT * EXCLUDE (id) FROM usage_snapshots WHERE user_id NOT IN (SELECT requester FROM fresh)
UNION ALL
SELECT *, {as_of} FROM fresh
