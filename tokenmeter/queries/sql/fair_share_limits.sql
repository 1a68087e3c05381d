-- Cutting the k largest demands to a common amount is affordable up to what the other demands
-- leave, divided by k. The limit is the best of those amounts.
WITH demands AS (
    SELECT entity_id AS group_name, (monthly_dollar_limit * 100)::BIGINT AS budget, email,
           greatest((dollar_cost_30d * 100)::BIGINT, 0) AS demand
    FROM budget_configs
    LEFT JOIN {memberships} m ON m.group_name = entity_id
    LEFT JOIN {user_costs} ON requester = email
    WHERE entity_type = 'group' AND monthly_dollar_limit >= 0
), cuts AS (
    SELECT *, sum(demand) OVER (PARTITION BY group_name) AS total,
           floor((budget - total + sum(demand) OVER largest) / count(*) OVER largest) AS affordable
    FROM demands
    WINDOW largest AS (PARTITION BY group_name ORDER BY demand DESC, email)
), limits AS (
    SELECT *, if(total > budget, max(affordable) OVER (PARTITION BY group_name), NULL) AS cents
    FROM cuts
)
SELECT group_name, (total::BIGINT * 0.01)::DECIMAL(18,2) AS total_demand,
       (cents::BIGINT * 0.01)::DECIMAL(18,2) AS member_limit,
       count(*) FILTER (demand > cents) AS capped_members
FROM limits
GROUP BY ALL
