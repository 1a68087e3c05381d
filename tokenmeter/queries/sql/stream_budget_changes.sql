WITH stored AS (
    SELECT *,
           (
               SELECT min(seq) FROM change_requests
               WHERE operation = 'delete_budget' AND budget_id = id
           ) AS deleted_seq
    FROM {set_default_budget}
), saves AS (
    SELECT 'user' AS entity_type, c.entity_id, c.daily_dollar_limit, c.weekly_dollar_limit,
           c.monthly_dollar_limit, true AS is_custom,
           if(id IS NOT NULL AND deleted_seq IS NULL, s.created_at,
              arg_min(received_at, seq) OVER (PARTITION BY c.entity_id)) AS created_at,
           received_at AS updated_at
    FROM change_requests c
    LEFT JOIN stored s ON s.entity_type = 'user' AND s.entity_id = c.entity_id
    WHERE operation = 'save_budget' AND c.entity_id IS NOT NULL
      AND (deleted_seq IS NULL OR seq > deleted_seq)
    QUALIFY row_number() OVER (PARTITION BY c.entity_id ORDER BY seq DESC) = 1
)
SELECT * FROM saves
UNION ALL
SELECT * EXCLUDE (id, created_by, deleted_seq)
FROM stored ANTI JOIN saves USING (entity_type, entity_id)
WHERE deleted_seq IS NULL
