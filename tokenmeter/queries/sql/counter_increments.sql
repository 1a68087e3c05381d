SELECT user_email, name, (point_time AT TIME ZONE 'UTC')::DATE AS point_date,
       sum(rise) AS increase, count(*) FILTER (reading < previous) AS reset_count
FROM {point_increases}
GROUP BY ALL
