WITH once AS (
    SELECT DISTINCT user_email, name, e.value AS exemplar_value,
           make_timestamp(e.time_unix_nano // 1000 - (e.time_unix_nano % 1000 < 0)::INT)
               AT TIME ZONE 'UTC' AS exemplar_time,
           e.trace_id, e.span_id
    FROM (SELECT user_email, name, unnest(exemplars) AS e FROM {owned_points})
    WHERE isfinite(e.value)
)
SELECT user_email, name,
       (row_number() OVER (
           PARTITION BY user_email, name
           ORDER BY exemplar_value DESC, exemplar_time NULLS LAST, trace_id NULLS LAST,
                    span_id NULLS LAST
       ))::INT AS position,
       exemplar_value, exemplar_time, trace_id, span_id
FROM once
QUALIFY position <= 3
