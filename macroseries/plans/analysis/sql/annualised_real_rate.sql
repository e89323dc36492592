WITH rates AS (
    SELECT market_id, date_trunc('month', obs_date)::DATE AS month_start,
        (1 + avg(daily_rate) / 100) ** 252 AS wealth
    FROM silver_rate
    GROUP BY ALL
), years AS (
    SELECT market_id, month_start, product(1 + first_inflation / 100) OVER w AS prices
    FROM ${market_months}
    WHERE first_inflation IS NOT NULL
    WINDOW w AS (PARTITION BY market_id ORDER BY month_no ROWS 11 PRECEDING)
    QUALIFY count(*) OVER w = 12 AND min(month_no) OVER w = month_no - 11
)
SELECT market_id, month_start, 100 * (wealth - 1) AS annual_rate,
    100 * (prices - 1) AS annual_inflation,
    100 * (wealth / nullif(prices, 0) - 1) AS annual_real_rate
FROM rates LEFT JOIN years USING (market_id, month_start)
