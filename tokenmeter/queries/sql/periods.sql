-- Each budget period with the calendar unit that it spans.
SELECT *, ('1 ' || unit)::INTERVAL AS length
FROM (VALUES ('daily', 'day'), ('weekly', 'week'), ('monthly', 'month')) periods(period, unit)
