SELECT market_id, month_start,
    round(round(sum(rate_total) OVER w * 1e6, 6)) / 1e6 AS rate_12m,
    round(round(sum(first_inflation) OVER w * 1e6, 6)) / 1e6 AS inflation_12m,
    round(round(sum(rate_total - first_inflation) OVER w * 1e6, 6)) / 1e6 AS real_rate_12m,
    product(rate_factor) OVER w / nullif(product(1 + first_inflation / 100) OVER w, 0)
        AS real_growth_factor
FROM ${market_months}
WHERE rate_total IS NOT NULL AND first_inflation IS NOT NULL
WINDOW w AS (PARTITION BY market_id ORDER BY month_no ROWS 11 PRECEDING)
QUALIFY count(*) OVER w = 12 AND min(month_no) OVER w = month_no - 11
