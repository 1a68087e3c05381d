SELECT DISTINCT requester
FROM {recent_usage}
WHERE requester <> ''
