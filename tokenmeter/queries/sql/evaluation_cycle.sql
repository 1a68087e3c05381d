WITH raised AS {new_warnings}, expired AS {expired_warnings}
SELECT * EXCLUDE (id)
FROM budget_warnings ANTI JOIN raised USING (user_id, reason) ANTI JOIN expired USING (id)
UNION ALL
SELECT * EXCLUDE (id, resolved_at, is_active), {as_of}, false FROM expired
UNION ALL
SELECT raised.*, resolved_at, true FROM raised LEFT JOIN budget_warnings USING (user_id, reason)
