WITH kept AS (
    SELECT DISTINCT series, user_email, name, point_time, explicit_bounds, bucket_counts
    FROM {owned_points}
    WHERE kind = 'histogram' AND point_time IS NOT NULL AND temporality IS NOT NULL
      AND len([b FOR b IN explicit_bounds IF isfinite(b)]) = len(explicit_bounds)
      AND len([c FOR c IN bucket_counts IF c >= 0]) = len(bucket_counts)
      AND len(bucket_counts) = len(explicit_bounds) + 1
    QUALIFY temporality = 'delta' OR point_time = max(point_time) OVER (PARTITION BY series)
), buckets AS (
    SELECT user_email, name, unnest(explicit_bounds) AS bound, unnest(bucket_counts) AS n
    FROM kept
), cumulated AS (
    SELECT *, sum(n) OVER (PARTITION BY user_email, name) AS total,
           sum(n) OVER (PARTITION BY user_email, name ORDER BY bound NULLS LAST) AS so_far
    FROM buckets
)
SELECT user_email, name, total::BIGINT AS observations,
       min(bound) FILTER (100 * so_far >= 50 * total) AS p50,
       min(bound) FILTER (100 * so_far >= 95 * total) AS p95,
       min(bound) FILTER (100 * so_far >= 99 * total) AS p99
FROM cumulated
WHERE total > 0
GROUP BY ALL
