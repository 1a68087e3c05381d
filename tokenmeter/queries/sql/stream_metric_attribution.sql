SELECT user_email, name, count(DISTINCT session_id) AS session_count,
       sum(points)::BIGINT AS point_count, sum(contribution) AS total
FROM {series_totals}
LEFT JOIN {session_owners} USING (session_id)
GROUP BY ALL
