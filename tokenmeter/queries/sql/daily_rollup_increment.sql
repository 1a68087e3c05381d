SELECT usage_date, requester, endpoint_name, sum(COLUMNS('.*_tokens'))::BIGINT,
       count(*) AS request_count,
       max(CASE WHEN ingested_at < TIMESTAMPTZ '2024-01-20 00:00:00+00' THEN 1
                WHEN ingested_at < TIMESTAMPTZ '2024-01-25 00:00:00+00' THEN 2
                ELSE 3
           END) AS last_load
FROM {dated_usage}
GROUP BY usage_date, requester, endpoint_name
