WITH active AS (
    SELECT DISTINCT requester FROM {recent_usage} WHERE requester IS NOT NULL
), spellings AS (
    SELECT requester AS name,
           translate(trim(requester, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT requester FROM active UNION SELECT entity_id FROM budget_configs)
)
SELECT id, entity_id,
       (
           SELECT max(event_time) FROM gateway_usage
           WHERE requester = entity_id AND event_time <= {as_of}
       ) AS last_request_at,
       entity_id IN (SELECT email FROM identities) AS in_directory,
       (
           SELECT min(other.name)
           FROM spellings own JOIN spellings other USING (loose)
           WHERE own.name = entity_id AND other.name IN (SELECT requester FROM active)
       ) AS similar_requester
FROM budget_configs
WHERE entity_type = 'user' AND entity_id NOT IN (SELECT requester FROM active)
