WITH entries AS {readable_audit}, events AS (
    SELECT id, created_at, user_id, details ->> 'reason' AS reason,
           if(action = 'resolve_warning', 'expiry', NULL) AS ending
    FROM entries
    WHERE action IN ('add_warning', 'resolve_warning') AND user_id IS NOT NULL
    UNION ALL
    SELECT e.id, created_at, w.user_id, w.reason, 'manual'
    FROM entries e JOIN budget_warnings w ON w.id = TRY_CAST(details ->> 'warning_id' AS BIGINT)
    WHERE action = 'resolve_warning' AND e.user_id IS NULL
)
SELECT id AS audit_id, user_id, reason,
       (count(*) FILTER (ending IS NULL) OVER subject)::INT AS episode_number,
       created_at AS raised_at,
       lead(if(ending IS NULL, NULL, created_at)) OVER subject AS resolved_at,
       lead(ending) OVER subject AS resolution,
       (epoch_us(resolved_at) - epoch_us(created_at)) // 1000000 AS open_seconds
FROM events
WHERE reason IS NOT NULL
WINDOW subject AS (PARTITION BY user_id, reason ORDER BY created_at, id)
QUALIFY ending IS NULL
