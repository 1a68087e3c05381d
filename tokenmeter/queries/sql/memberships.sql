SELECT DISTINCT email, unnest(groups) AS group_name
FROM identities
