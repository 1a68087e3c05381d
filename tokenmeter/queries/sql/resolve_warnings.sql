WITH resolutions AS (
    SELECT warning_id AS id, arg_max(received_at, seq) AS received_at
    FROM change_requests
    WHERE operation = 'resolve_warning'
    GROUP BY warning_id
)
SELECT w.* REPLACE (
    coalesce(received_at, resolved_at) AS resolved_at,
    if(received_at IS NULL, is_active, false) AS is_active
)
FROM budget_warnings w
LEFT JOIN resolutions USING (id)
