SELECT requester,
       sum(COLUMNS('dollar_cost_.*'))::DECIMAL(18,2),
       sum(COLUMNS('total_tokens_.*|request_count_.*'))::BIGINT
FROM {endpoint_costs}
GROUP BY requester
