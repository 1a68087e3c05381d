SELECT requester, period, date_trunc(unit, usage_date)::DATE AS period_start,
       (date_trunc(unit, usage_date) + length)::DATE AS period_end,
       sum(total_tokens)::BIGINT AS total_tokens, count(*) AS request_count
FROM {dated_usage}, {periods}
GROUP BY ALL
