WITH pairs AS (
    SELECT u.endpoint_name, count(*) AS requests, sum(total_tokens) AS tokens,
           CASE WHEN count(p.endpoint_name) = 0 THEN 'no_price'
                WHEN count(dbu_per_input_token + dbu_per_output_token) = 0 THEN 'null_rate'
                WHEN count(input_tokens) = 0 OR count(output_tokens) = 0 THEN 'null_tokens'
           END AS cause
    FROM {recent_usage} u
    LEFT JOIN endpoint_prices p ON p.endpoint_name = u.endpoint_name
    GROUP BY requester, u.endpoint_name
), spellings AS (
    SELECT endpoint_name AS name,
           translate(trim(endpoint_name, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT endpoint_name FROM pairs UNION SELECT endpoint_name FROM endpoint_prices)
)
SELECT endpoint_name, cause, count(*) AS requester_count, sum(requests)::BIGINT AS request_count,
       coalesce(sum(tokens), 0)::BIGINT AS total_tokens,
       (
           SELECT min(other.name)
           FROM spellings own JOIN spellings other USING (loose)
           WHERE cause = 'no_price' AND own.name = pairs.endpoint_name
             AND other.name IN (SELECT p.endpoint_name FROM endpoint_prices p)
       ) AS similar_endpoint
FROM pairs
WHERE cause IS NOT NULL
GROUP BY endpoint_name, cause
