WITH shares AS (
    SELECT group_name, (dollar_cost_30d * 100)::BIGINT AS cents,
           count(*) OVER (PARTITION BY requester) AS n,
           row_number() OVER (PARTITION BY requester ORDER BY group_name) AS place,
           (cents % n + n) % n AS leftover
    FROM {user_costs}
    LEFT JOIN {memberships} ON email = requester AND group_name <> ''
)
SELECT group_name, count(*) AS requester_count,
       (sum((cents - leftover) // n + if(place <= leftover, 1, 0))::BIGINT * 0.01)::DECIMAL(18,2)
           AS dollar_cost
FROM shares
GROUP BY group_name
