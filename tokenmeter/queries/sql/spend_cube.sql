WITH cells AS (
    SELECT date_trunc('month', usage_date)::DATE AS month_start, requester, requester_type,
           endpoint_name, destination_model, count(*) AS requests,
           coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0) AS cost
    FROM {rated_usage}
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT grouping(month_start, requester_type, destination_model)::INT AS total_level,
       month_start, requester_type, destination_model, sum(cost)::DECIMAL(18,2) AS dollar_cost,
       sum(requests)::BIGINT AS request_count, count(DISTINCT requester) AS requester_count
FROM cells
GROUP BY CUBE (month_start, requester_type, destination_model)
HAVING count(*) > 0
