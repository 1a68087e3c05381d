SELECT email, display_name, coalesce(list_contains(groups, 'admins'), false) AS is_admin
FROM identities
