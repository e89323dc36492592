-- Each month's earliest inflation figure at the two published decimals.
SELECT market_id, month_start, month_no, round(round(first_inflation * 100, 6)) / 100 AS inflation
FROM ${market_months}
WHERE first_inflation IS NOT NULL
