SELECT DISTINCT * EXCLUDE (ingested_at, usage_date)
FROM {recent_usage}
