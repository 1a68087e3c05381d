SELECT * EXCLUDE (id)
FROM usage_snapshots
WHERE user_id IN (SELECT entity_id FROM change_requests WHERE operation = 'save_budget')
