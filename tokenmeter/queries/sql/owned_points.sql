SELECT p.*, user_email
FROM {point_details} p
LEFT JOIN session_mappings USING (session_id)
