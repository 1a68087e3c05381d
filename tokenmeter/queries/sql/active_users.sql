-- The exact counts that approx_active_users estimates.
WITH seen AS (
    SELECT DISTINCT endpoint_name, usage_date, requester FROM {dated_usage} WHERE requester <> ''
)
SELECT d.endpoint_name, d.usage_date,
       count(DISTINCT requester) FILTER (s.usage_date = d.usage_date) AS users_1d,
       count(DISTINCT requester) FILTER (s.usage_date >= date_trunc('week', d.usage_date))
           AS users_7d,
       count(DISTINCT requester) AS users_30d
FROM (SELECT DISTINCT endpoint_name, usage_date FROM seen) d
JOIN seen s ON s.endpoint_name IS NOT DISTINCT FROM d.endpoint_name
           AND d.usage_date - s.usage_date BETWEEN 0 AND 30
GROUP BY d.endpoint_name, d.usage_date
