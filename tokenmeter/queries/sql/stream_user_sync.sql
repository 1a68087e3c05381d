SELECT entity_id, * EXCLUDE (entity_id, updated_at), 1::BIGINT AS audit_entries
FROM {default_copies}
