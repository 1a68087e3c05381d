WITH kept AS (
    SELECT DISTINCT series, user_email, name, point_time, scale, zero_count,
           positive_bucket AS up, negative_bucket AS down
    FROM {owned_points}
    WHERE scale IS NOT NULL AND point_time IS NOT NULL AND temporality IS NOT NULL
    QUALIFY temporality = 'delta' OR point_time = max(point_time) OVER (PARTITION BY series)
), sides AS (
    SELECT user_email, name, scale, min(scale) OVER (PARTITION BY user_email, name) AS merged_scale,
           unnest(['zero', 'positive', 'negative']) AS side,
           unnest([0, up."offset", down."offset"]) AS first_index,
           unnest([[zero_count], up.bucket_counts, down.bucket_counts]) AS counts
    FROM kept
), buckets AS (
    SELECT *, unnest(counts) AS n, generate_subscripts(counts, 1) - 1 AS place FROM sides
)
SELECT user_email, name, side,
       floor((coalesce(first_index, 0) + place) / pow(2, scale - merged_scale))::BIGINT
           AS bucket_index,
       merged_scale, sum(n)::BIGINT AS observations
FROM buckets
GROUP BY ALL
HAVING observations > 0
