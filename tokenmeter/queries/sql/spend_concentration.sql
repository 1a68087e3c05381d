SELECT requester, dollar_cost_30d, row_number() OVER ranking AS position,
       (sum(dollar_cost_30d) OVER ranking)::DECIMAL(18,2) AS running_cost,
       running_cost::DOUBLE / nullif(sum(dollar_cost_30d) OVER (), 0)::DOUBLE AS running_share
FROM {user_costs}
WHERE requester IS NOT NULL
WINDOW ranking AS (ORDER BY dollar_cost_30d DESC, requester)
