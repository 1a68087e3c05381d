SELECT name, kind, point_time, point_value, session_id, user_email
FROM {owned_points}
