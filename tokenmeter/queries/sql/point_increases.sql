WITH once AS (
    SELECT series, user_email, name, session_id, temporality, attributes['type'] AS token_type,
           point_time, max(point_value) AS reading
    FROM {owned_points}
    WHERE is_monotonic AND temporality IS NOT NULL
      AND point_time IS NOT NULL AND point_value IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       if(temporality = 'delta', NULL, lag(reading) OVER (PARTITION BY series ORDER BY point_time))
           AS previous,
       if(reading >= previous, reading - previous, reading) AS rise
FROM once
