-- The exact counts that approx_metric_cardinality estimates.
WITH places AS (
    SELECT name, unnest(['point', 'resource']) AS place,
           unnest([attributes, resource.attributes]) AS pairs
    FROM {point_details}
)
SELECT name, place, entry.key AS attribute_key, count(*) AS entry_count,
       count(DISTINCT entry.value) AS distinct_values
FROM (SELECT name, place, unnest(map_entries(pairs)) AS entry FROM places)
WHERE entry.value IS NOT NULL
GROUP BY ALL
