WITH once AS (
    SELECT series, name, session_id, temporality, point_time, max(point_value) AS reading
    FROM {point_details}
    WHERE point_time IS NOT NULL AND point_value IS NOT NULL
    GROUP BY ALL
)
SELECT name, session_id, count(*) AS points,
       if(temporality = 'delta', sum(reading), arg_max(reading, point_time)) AS contribution
FROM once
GROUP BY series, name, session_id, temporality
