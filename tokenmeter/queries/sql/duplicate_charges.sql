WITH budgets AS {budgets_in_force}, deliveries AS (SELECT * FROM gateway_usage), billed AS (
    SELECT *, {broken_limit} AS reason FROM {user_costs} LEFT JOIN budgets ON email = requester
), owed AS (
    WITH gateway_usage AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM deliveries)
    SELECT *, {broken_limit} AS reason FROM {user_costs} LEFT JOIN budgets ON email = requester
)
SELECT requester, billed.request_count_30d - owed.request_count_30d AS extra_requests,
       (billed.dollar_cost_30d - owed.dollar_cost_30d)::DECIMAL(18,2) AS overcharge,
       billed.reason IS NOT NULL AND owed.reason IS NULL AS wrongly_blocked
FROM billed
JOIN owed USING (requester)
WHERE extra_requests > 0
