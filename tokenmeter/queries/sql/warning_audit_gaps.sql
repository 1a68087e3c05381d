SELECT w.id, w.user_id, reason, enforced_at, count(a.id) AS entry_count
FROM budget_warnings w
LEFT JOIN {readable_audit} a
       ON action = 'add_warning' AND a.user_id = w.user_id AND (details ->> 'reason') = reason
      AND created_at >= enforced_at AND created_at < enforced_at + INTERVAL 5 MINUTE
GROUP BY ALL
HAVING entry_count <> 1
