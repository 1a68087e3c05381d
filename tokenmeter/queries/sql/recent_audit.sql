SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS position, *
FROM audit_log
QUALIFY position <= 100
