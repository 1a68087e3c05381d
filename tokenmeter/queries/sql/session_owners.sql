-- The session table after all registrations.
WITH registered AS (
    SELECT session_id, arg_max(caller, seq) AS caller, arg_min(received_at, seq) AS received_at
    FROM change_requests
    WHERE operation = 'register_session' AND session_id IS NOT NULL AND caller IS NOT NULL
    GROUP BY session_id
)
SELECT session_id, coalesce(caller, user_email) AS user_email,
       coalesce(created_at, received_at) AS created_at
FROM session_mappings
FULL JOIN registered USING (session_id)
