SELECT market_id, month_start, count(*) OVER w AS months,
    100 * product(rate_factor) OVER w AS rate_index,
    100 * product(1 + first_inflation / 100) OVER w AS price_index,
    100 * rate_index / nullif(price_index, 0) AS real_index
FROM ${market_months}
WHERE rate_total IS NOT NULL AND first_inflation IS NOT NULL
WINDOW w AS (PARTITION BY market_id ORDER BY month_no)
