WITH work AS (
    SELECT session_id,
           sum(rise) FILTER (name = 'agent.token.usage' AND token_type = 'input') AS inputs,
           sum(rise) FILTER (name = 'agent.token.usage' AND token_type = 'output') AS outputs,
           sum(rise) FILTER (name = 'agent.lines.changed') AS lines
    FROM {point_increases}
    GROUP BY session_id
)
SELECT session_id, user_email, min(point_time) AS first_point, max(point_time) AS last_point,
       coalesce(inputs, 0) AS input_tokens, coalesce(outputs, 0) AS output_tokens,
       coalesce(lines, 0) AS lines_changed,
       max(point_value) FILTER (name = 'agent.context.size') AS peak_context
FROM {owned_points}
LEFT JOIN work USING (session_id)
WHERE session_id IS NOT NULL AND point_time IS NOT NULL
GROUP BY ALL
