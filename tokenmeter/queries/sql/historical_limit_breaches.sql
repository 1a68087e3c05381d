WITH versioned AS (
    SELECT d.*, budget_state, daily_dollar_limit AS own_limit
    FROM {daily_costs} d
    LEFT JOIN {budget_history}
           ON user_id = requester AND (valid_from AT TIME ZONE 'UTC')::DATE <= usage_date
    QUALIFY row_number() OVER (PARTITION BY requester, usage_date ORDER BY version_number DESC) = 1
), limited AS (
    SELECT requester, usage_date, dollar_cost,
           if(budget_state = 'custom', own_limit, (
               SELECT first(daily_dollar_limit ORDER BY id DESC) FROM default_budgets
               WHERE (updated_at AT TIME ZONE 'UTC')::DATE <= usage_date
           )) AS dollar_limit,
           if(budget_state = 'custom', 'custom', 'default') AS limit_source
    FROM versioned
)
SELECT *,
       EXISTS (
           FROM audit_log
           WHERE action = 'add_warning' AND user_id = requester
             AND (created_at AT TIME ZONE 'UTC')::DATE = usage_date
       ) AS warned
FROM limited
WHERE dollar_limit = 0 OR dollar_limit < dollar_cost
