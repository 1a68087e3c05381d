SELECT coalesce(sum(dollar_cost_1d), 0)::DECIMAL(18,2) AS cost_today,
       coalesce(sum(request_count_1d), 0)::BIGINT AS requests_today,
       count(*) FILTER (request_count_1d > 0) AS active_users
FROM {user_costs}
