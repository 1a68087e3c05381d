WITH assigned AS (
    SELECT u.*,
           (
               SELECT first(session_id ORDER BY created_at DESC, id DESC)
               FROM session_mappings
               WHERE user_email = u.requester
                 AND created_at BETWEEN u.event_time - INTERVAL 12 HOUR AND u.event_time
           ) AS session_id
    FROM {rated_usage} u
), itemized AS (
    SELECT requester, session_id, count(*) AS requests,
           coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0) AS cost
    FROM assigned
    GROUP BY requester, session_id, endpoint_name
)
SELECT requester, session_id, sum(requests)::BIGINT AS request_count,
       sum(cost)::DECIMAL(18,2) AS dollar_cost
FROM itemized
GROUP BY ALL
