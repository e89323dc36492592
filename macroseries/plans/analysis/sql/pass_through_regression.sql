-- Each coefficient is a simple slope, corrected for the part that the other predictor explains.
WITH examples AS (
    SELECT c.market_id, c.first_inflation AS past, fx_change AS fx, m.first_inflation AS y
    FROM ${monthly_changes} c
    JOIN ${market_months} m ON m.market_id = c.market_id AND m.month_no = c.month_no + 1
    WHERE past IS NOT NULL AND fx IS NOT NULL AND y IS NOT NULL
), fits AS (
    SELECT market_id, count(*) AS n,
        CASE WHEN n >= 12 AND count(DISTINCT past) > 1 AND count(DISTINCT fx) > 1
            AND abs(corr(past, fx)) <= 0.999 THEN 1 - corr(past, fx) ** 2 END AS free,
        (regr_slope(y, past) - regr_slope(y, fx) * regr_slope(fx, past)) / free AS persistence,
        (regr_slope(y, fx) - regr_slope(y, past) * regr_slope(past, fx)) / free AS pass_through,
        avg(y) - persistence * avg(past) - pass_through * avg(fx) AS intercept
    FROM examples
    GROUP BY market_id
)
SELECT market_id, n, intercept, persistence, pass_through FROM fits
