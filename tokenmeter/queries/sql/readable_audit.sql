-- The audit log with details as JSON, null where they cannot be read.
SELECT * REPLACE (TRY_CAST(details AS JSON) AS details)
FROM audit_log
