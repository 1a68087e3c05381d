SELECT (point_time AT TIME ZONE 'UTC')::DATE AS point_date,
       count(*) - count(session_id) AS no_session_points,
       count(session_id) - count(user_email) AS unmapped_points,
       count(user_email) AS mapped_points,
       count(DISTINCT session_id) FILTER (user_email IS NULL) AS unmapped_sessions,
       count(DISTINCT user_email) AS mapped_users
FROM {owned_points}
GROUP BY point_date
