SELECT requester AS user_email, usage_date, sum(COLUMNS('.*_tokens'))::BIGINT,
       count(*) AS request_count
FROM {recent_usage}
WHERE requester <> ''
GROUP BY requester, usage_date
