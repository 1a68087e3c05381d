WITH records AS (
    SELECT DISTINCT request_id, requester, input_token_count AS i, output_token_count AS o
    FROM serving_usage
), checked AS (
    SELECT *, request_id IN (SELECT request_id FROM gateway_usage) AS is_known,
           EXISTS (
               FROM gateway_usage g
               WHERE g.request_id = records.request_id
                 AND input_tokens IS NOT DISTINCT FROM i AND output_tokens IS NOT DISTINCT FROM o
           ) AS agrees
    FROM records
)
SELECT requester, count(*) FILTER (agrees) AS matched_count,
       count(*) FILTER (is_known AND NOT agrees) AS mismatched_count,
       count(*) FILTER (NOT is_known) AS bypassed_count,
       sum(if(is_known, 0, coalesce(i, 0) + coalesce(o, 0)))::BIGINT AS bypassed_tokens
FROM checked
GROUP BY requester
