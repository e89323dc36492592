WITH pairs AS (
    SELECT c.market_id, fx_change AS x, inflation AS y
    FROM ${monthly_changes} c
    JOIN ${published_inflation} i ON i.market_id = c.market_id AND i.month_no = c.month_no + 1
    WHERE fx_change IS NOT NULL
)
SELECT market_id, count(*) AS n,
    CASE WHEN n >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
        THEN round(round(corr(x, y) * 1e6, 6)) / 1e6 END AS correlation,
    CASE WHEN n >= 3 AND count(DISTINCT x) > 1
        THEN round(round(regr_slope(y, x) * 1e6, 6)) / 1e6 END AS slope,
    count(*) FILTER (x >= 2) AS shock_months,
    round(round(avg(y) FILTER (x >= 2) * 1e6, 6)) / 1e6 AS after_shock,
    round(round(avg(y) FILTER (x < 2) * 1e6, 6)) / 1e6 AS after_other
FROM pairs
GROUP BY market_id
