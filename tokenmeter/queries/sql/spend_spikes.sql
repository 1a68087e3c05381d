WITH days AS {daily_costs}
SELECT d.requester, d.usage_date, d.dollar_cost, count(b.usage_date) AS baseline_days,
       quantile_disc(b.dollar_cost, 0.5) AS baseline_cost,
       baseline_days >= 5 AND d.dollar_cost > 1 AND d.dollar_cost > 5 * baseline_cost AS is_spike
FROM days d
LEFT JOIN days b ON b.requester = d.requester AND d.usage_date - b.usage_date BETWEEN 1 AND 30
GROUP BY d.requester, d.usage_date, d.dollar_cost
