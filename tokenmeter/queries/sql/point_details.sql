-- Every data point with its nested details and the series that it belongs to.
WITH chosen AS (
    SELECT *,
           CASE WHEN gauge IS NOT NULL THEN 'gauge'
                WHEN "sum" IS NOT NULL THEN 'sum'
                WHEN histogram IS NOT NULL THEN 'histogram'
                WHEN exponential_histogram IS NOT NULL THEN 'exponential_histogram'
                WHEN summary IS NOT NULL THEN 'summary'
           END AS kind
    FROM otel_metrics
), fields AS (
    SELECT name, unit, kind, resource, gauge.* FROM chosen WHERE kind = 'gauge'
    UNION ALL BY NAME
    SELECT name, unit, kind, resource, "sum".* FROM chosen WHERE kind = 'sum'
    UNION ALL BY NAME
    SELECT name, unit, kind, resource, histogram.* FROM chosen WHERE kind = 'histogram'
    UNION ALL BY NAME
    SELECT name, unit, kind, resource, exponential_histogram.*
    FROM chosen WHERE kind = 'exponential_histogram'
    UNION ALL BY NAME
    SELECT name, unit, kind, resource, summary.* FROM chosen WHERE kind = 'summary'
)
SELECT *,
       make_timestamp(start_time_unix_nano // 1000 - (start_time_unix_nano % 1000 < 0)::INT)
           AT TIME ZONE 'UTC' AS start_time,
       make_timestamp(time_unix_nano // 1000 - (time_unix_nano % 1000 < 0)::INT)
           AT TIME ZONE 'UTC' AS point_time,
       if(isfinite(coalesce("value", "sum")), coalesce("value", "sum"), NULL) AS point_value,
       CASE aggregation_temporality WHEN 'AGGREGATION_TEMPORALITY_DELTA' THEN 'delta'
                                    WHEN 'AGGREGATION_TEMPORALITY_CUMULATIVE' THEN 'cumulative'
       END AS temporality,
       coalesce(attributes['session.id'], resource.attributes['session.id']) AS session_id,
       coalesce(list_sort(map_entries(attributes)), []) AS entries,
       (name, kind, temporality, start_time, entries,
        coalesce(list_sort(map_entries(resource.attributes)), [])) AS series
FROM fields
