WITH seen AS (
    SELECT *, usage_date = snapshot_date AS today,
           usage_date >= date_trunc('week', snapshot_date) AS this_week
    FROM (SELECT *, usage_date + unnest(range(31))::INT AS snapshot_date FROM {dated_usage})
    WHERE requester IS NOT NULL AND snapshot_date BETWEEN DATE '2023-10-01' AND DATE '2024-01-24'
), pairs AS (
    SELECT snapshot_date, requester,
           round(0.07 * (i * sum(if(today, input_tokens, 0))::BIGINT
                         + o * sum(if(today, output_tokens, 0))::BIGINT), 2) AS dollar_cost_1d,
           round(0.07 * (i * sum(if(this_week, input_tokens, 0))::BIGINT
                         + o * sum(if(this_week, output_tokens, 0))::BIGINT), 2) AS dollar_cost_7d,
           round(0.07 * (i * sum(input_tokens)::BIGINT + o * sum(output_tokens)::BIGINT), 2)
               AS dollar_cost_30d,
           sum(if(today, total_tokens, 0)) AS total_tokens_1d,
           sum(if(this_week, total_tokens, 0)) AS total_tokens_7d,
           sum(total_tokens) AS total_tokens_30d,
           count(*) FILTER (today) AS request_count_1d,
           count(*) FILTER (this_week) AS request_count_7d,
           count(*) AS request_count_30d
    FROM seen
    LEFT JOIN endpoint_prices p(endpoint_name, i, o) USING (endpoint_name)
    GROUP BY snapshot_date, requester, endpoint_name, i, o
)
SELECT snapshot_date, requester,
       coalesce(sum(COLUMNS('dollar_cost_.*')), 0)::DECIMAL(18,2) AS "\0",
       sum(COLUMNS('total_tokens_.*|request_count_.*'))::BIGINT
FROM pairs
GROUP BY snapshot_date, requester
