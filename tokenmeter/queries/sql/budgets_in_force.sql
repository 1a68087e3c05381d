-- The budget of every user whom any table names.
WITH own AS (SELECT * FROM budget_configs WHERE entity_type = 'user'), users AS (
    SELECT email FROM identities
    UNION SELECT user_id FROM usage_snapshots
    UNION SELECT requester FROM gateway_usage WHERE requester IS NOT NULL
)
SELECT entity_id AS email, entity_type, id AS budget_id, COLUMNS('.*_dollar_limit'), is_custom,
       updated_at
FROM own
UNION ALL
SELECT email, 'default', id, COLUMNS('.*_dollar_limit'), false, updated_at
FROM users, {latest_default}
WHERE email NOT IN (SELECT entity_id FROM own)
