WITH samples AS (
    SELECT * FROM (
        SELECT unnest(['input', 'output']) AS side,
               unnest([length(prompt_text), length(response_text)]) AS size,
               unnest([input_token_count, output_token_count]) AS tokens
        FROM serving_usage
    )
    WHERE size > 0 AND tokens > 0
), lines AS (
    SELECT side, count(*) AS sample_count, regr_slope(ln(tokens), ln(size)) AS slope,
           regr_intercept(ln(tokens), ln(size)) AS intercept
    FROM samples
    GROUP BY side
    HAVING count(DISTINCT size) > 1
)
SELECT lines.*, avg(abs(tokens - exp(intercept + slope * ln(size)))) AS fit_error,
       avg(abs(tokens - (size + 1) // 4)) AS rule_error
FROM lines
JOIN samples USING (side)
GROUP BY ALL
