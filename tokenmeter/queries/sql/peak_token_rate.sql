WITH spans AS (
    SELECT requester, event_time, coalesce(sum(total_tokens) OVER span, 0) AS tokens,
           count(*) OVER span AS requests
    FROM {dated_usage}
    WHERE requester IS NOT NULL
    WINDOW span AS (PARTITION BY requester ORDER BY epoch_us(event_time) RANGE 299999999 PRECEDING)
)
SELECT requester, max(tokens)::BIGINT AS peak_tokens,
       first(event_time ORDER BY tokens DESC, event_time) AS peak_time,
       max(requests) AS peak_requests
FROM spans
GROUP BY requester
