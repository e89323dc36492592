WITH changes AS ${monthly_changes}
SELECT a.market_id, b.month_no - a.month_no AS lag_months, count(*) AS n,
    CASE WHEN n >= 3 AND count(DISTINCT a.rate_change) > 1 AND count(DISTINCT b.growth) > 1
        THEN round(round(corr(a.rate_change, b.growth) * 1e6, 6)) / 1e6 END AS correlation
FROM changes a
JOIN changes b ON b.market_id = a.market_id AND b.month_no - a.month_no BETWEEN 0 AND 12
WHERE a.rate_change IS NOT NULL AND b.growth IS NOT NULL
GROUP BY a.market_id, lag_months
