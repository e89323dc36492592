SELECT market_id, date_trunc('month', obs_date)::DATE AS month_start,
    row_number() OVER (PARTITION BY market_id ORDER BY month_start DESC) AS position,
    avg(fx_quote) AS fx_avg, count(*) AS fx_days
FROM silver_fx
GROUP BY market_id, month_start
QUALIFY position <= 6
