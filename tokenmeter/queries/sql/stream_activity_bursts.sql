WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE AS starts_burst
    FROM {recent_usage}
    WHERE requester <> ''
    WINDOW in_order AS (PARTITION BY requester ORDER BY event_time)
), numbered AS (
    SELECT *,
           count(*) FILTER (starts_burst) OVER (PARTITION BY requester ORDER BY event_time) AS burst
    FROM marked
)
SELECT requester, min(event_time) AS first_request, max(event_time) AS last_request,
       count(*) AS request_count, coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
FROM numbered
GROUP BY requester, burst
