WITH spend AS (
    SELECT entity_id AS group_name, COLUMNS('.*_dollar_limit'), count(email) AS member_count,
           coalesce(sum(COLUMNS('dollar_cost_.*')), 0)::DECIMAL(18,2) AS "\0"
    FROM budget_configs
    LEFT JOIN {memberships} m ON m.group_name = entity_id
    LEFT JOIN {user_costs} ON requester = email
    WHERE entity_type = 'group'
    GROUP BY ALL
)
SELECT group_name, member_count, COLUMNS('dollar_cost_.*'), {broken_limit} AS reason
FROM spend
