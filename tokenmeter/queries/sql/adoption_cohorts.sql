WITH requests AS (
    SELECT requester, total_tokens, date_trunc('week', usage_date)::DATE AS week,
           min(week) OVER (PARTITION BY requester) AS cohort_week
    FROM {dated_usage}
    WHERE requester <> '' AND event_time <= {as_of}
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT requester) AS active_users,
       (SELECT count(DISTINCT requester) FROM requests c WHERE c.cohort_week = r.cohort_week)
           AS cohort_size,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
FROM requests r
GROUP BY cohort_week, week_offset
