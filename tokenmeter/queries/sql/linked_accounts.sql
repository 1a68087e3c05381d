WITH RECURSIVE claims AS (
    SELECT * FROM (
        SELECT user_email, session_id FROM session_mappings
        UNION
        SELECT caller, session_id FROM change_requests WHERE operation = 'register_session'
    )
    WHERE user_email IS NOT NULL AND session_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_email AS account, b.user_email AS neighbour
    FROM claims a JOIN claims b USING (session_id)
), reach(user_email, account) AS (
    SELECT * FROM links
    UNION
    SELECT user_email, neighbour FROM reach JOIN links USING (account)
)
SELECT user_email, min(account) AS cluster_email, count(*) AS cluster_size
FROM reach
GROUP BY user_email
