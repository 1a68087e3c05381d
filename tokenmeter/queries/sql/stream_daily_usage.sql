SELECT usage_date, requester, endpoint_name, sum(COLUMNS('.*_tokens'))::BIGINT,
       count(*) AS request_count
FROM {recent_usage}
GROUP BY usage_date, requester, endpoint_name
