WITH deliveries AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id, requester, requester_type, endpoint_name, event_time,
                     input_tokens, output_tokens, total_tokens, destination_model
        ORDER BY ingested_at
    ) AS delivery
    FROM gateway_usage
)
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS row_count,
       count(*) FILTER (coalesce(requester, '') = '') AS no_requester,
       count(*) FILTER (endpoint_name IS NULL) AS no_endpoint,
       count(*) FILTER (event_time IS NULL) AS no_time,
       count(*) FILTER (input_tokens IS NULL OR output_tokens IS NULL OR total_tokens IS NULL)
           AS null_tokens,
       count(*) FILTER (input_tokens < 0 OR output_tokens < 0 OR total_tokens < 0)
           AS negative_tokens,
       count(*) FILTER (total_tokens <> input_tokens::HUGEINT + output_tokens) AS total_mismatch,
       count(*) FILTER (event_time > ingested_at) AS future_rows,
       count(*) FILTER (ingested_at > event_time + INTERVAL 5 MINUTE) AS late_rows,
       count(*) FILTER (delivery > 1) AS extra_copies
FROM deliveries
GROUP BY ingest_date
