SELECT 'add_warning' AS action, user_id, reason, dollar_usage, dollar_limit,
       NULL::VARCHAR AS source, {as_of} AS created_at
FROM {new_warnings}
UNION ALL
SELECT 'resolve_warning', user_id, reason, NULL, NULL, NULL, {as_of} FROM {expired_warnings}
UNION ALL
SELECT 'auto_assign_budget', entity_id, NULL, NULL, NULL, 'ai_gateway_sync', {as_of}
FROM {default_copies}
