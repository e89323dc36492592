WITH prices (market_id, grain, value) AS (
    SELECT market_id, 'daily', fx_quote FROM silver_fx
    UNION ALL
    SELECT market_id, 'tick', price FROM ${distinct_ticks}
)
SELECT market_id, grain, count(*) AS n, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value,
    quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95,
    quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM prices
GROUP BY ALL
