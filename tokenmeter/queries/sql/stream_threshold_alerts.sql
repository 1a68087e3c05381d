WITH itemized AS (
    SELECT requester, usage_date,
           coalesce(round(sum(input_dollars) + sum(output_dollars), 2), 0) AS cost
    FROM {rated_usage}
    WHERE usage_date >= DATE '2023-12-26' AND event_time <= {as_of}
      AND coalesce(input_tokens, 0) >= 0 AND coalesce(output_tokens, 0) >= 0
      AND endpoint_name NOT IN (
          SELECT endpoint_name FROM endpoint_prices
          WHERE dbu_per_input_token < 0 OR dbu_per_output_token < 0
      )
    GROUP BY requester, usage_date, endpoint_name
)
SELECT requester, usage_date, threshold_percent, daily_dollar_limit AS dollar_limit
FROM itemized JOIN {budgets_in_force} ON email = requester,
     (VALUES (75), (100)) thresholds(threshold_percent)
WHERE daily_dollar_limit > 0
GROUP BY requester, usage_date, threshold_percent, daily_dollar_limit
HAVING 100 * sum(cost) >= threshold_percent * daily_dollar_limit
