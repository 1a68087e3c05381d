WITH saves AS (
    SELECT 'user' AS entity_type, entity_id, COLUMNS('.*_dollar_limit'), true AS is_custom,
           arg_min(received_at, seq) OVER (PARTITION BY entity_id) AS created_at,
           received_at AS updated_at
    FROM change_requests
    WHERE operation = 'save_budget' AND entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY seq DESC) = 1
)
SELECT * EXCLUDE (id) FROM budget_configs ANTI JOIN saves USING (entity_type, entity_id)
UNION ALL
SELECT saves.* REPLACE (coalesce(stored.created_at, saves.created_at) AS created_at), created_by
FROM saves LEFT JOIN budget_configs stored USING (entity_type, entity_id)
